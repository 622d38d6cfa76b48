-- Twenty-row Bollinger bands, band width and position.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), b AS (
  SELECT symbol, trade_date, close,
    CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS mid,
    CASE WHEN count(close) OVER w = 20 THEN stddev_pop(close) OVER w END AS sd
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, trade_date, mid, mid + 2 * sd AS upper, mid - 2 * sd AS lower,
  (4 * sd) / mid AS width,
  CASE WHEN sd <> 0 THEN (close - (mid - 2 * sd)) / (4 * sd) END AS position
FROM b
