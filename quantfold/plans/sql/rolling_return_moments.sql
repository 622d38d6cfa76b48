-- Rolling bias-corrected skewness and excess kurtosis over 63 rows.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date,
  CASE WHEN count(log_ret) OVER w >= 31 AND stddev_pop(log_ret) OVER w > 0 THEN skewness(log_ret) OVER w END AS skew_63,
  CASE WHEN count(log_ret) OVER w >= 31 AND stddev_pop(log_ret) OVER w > 0 THEN kurtosis(log_ret) OVER w END AS kurt_63
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
