-- Last 30 calendar days of bars per symbol: latest close, range, change, mean volume.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), w AS (
  SELECT * FROM latest WHERE trade_date > (SELECT max(trade_date) FROM latest) - INTERVAL 30 DAY
)
SELECT symbol,
  CASE WHEN arg_max_null(close_price, trade_date) IS NULL OR arg_max_null(close_price, trade_date) = 0
       THEN arg_max_null(adj_close, trade_date) ELSE arg_max_null(close_price, trade_date) END AS latest_close,
  min(low_price) AS low, max(high_price) AS high,
  CASE WHEN arg_min_null(close_price, trade_date) <> 0 THEN 100 * ((CASE WHEN arg_max_null(close_price, trade_date) IS NULL OR arg_max_null(close_price, trade_date) = 0
       THEN arg_max_null(adj_close, trade_date) ELSE arg_max_null(close_price, trade_date) END) / arg_min_null(close_price, trade_date) - 1) END AS change_pct,
  avg(volume) AS avg_volume
FROM w GROUP BY symbol
