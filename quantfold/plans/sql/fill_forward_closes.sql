-- Common calendar with short forward fills of missing closes (limit 5 rows).
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), cal AS (SELECT DISTINCT trade_date FROM c WHERE close IS NOT NULL),
span AS (SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM c GROUP BY symbol),
panel AS (
  SELECT s.symbol, cal.trade_date, c.close FROM span s JOIN cal ON cal.trade_date BETWEEN s.lo AND s.hi
  LEFT JOIN c ON c.symbol = s.symbol AND c.trade_date = cal.trade_date
), f AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS close_filled
  FROM panel
)
SELECT symbol, trade_date, close_filled, close IS NULL AND close_filled IS NOT NULL AS was_filled FROM f
