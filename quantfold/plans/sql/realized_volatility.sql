-- Rolling annualised volatility, the 5/63 ratio and the 21-row volatility z-score.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), v AS (
  SELECT symbol, trade_date,
    CASE WHEN count(log_ret) OVER w5 >= 2 THEN stddev_samp(log_ret) OVER w5 * sqrt(252) END AS vol_5,
    CASE WHEN count(log_ret) OVER w21 >= 10 THEN stddev_samp(log_ret) OVER w21 * sqrt(252) END AS vol_21,
    CASE WHEN count(log_ret) OVER w63 >= 31 THEN stddev_samp(log_ret) OVER w63 * sqrt(252) END AS vol_63,
    CASE WHEN count(log_ret) OVER w5 >= 3 THEN stddev_samp(log_ret) OVER w5 * sqrt(252) END AS v5,
    CASE WHEN count(log_ret) OVER w63 >= 30 THEN stddev_samp(log_ret) OVER w63 * sqrt(252) END AS v63
  FROM r WINDOW
    w5 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
    w21 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
    w63 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
)
SELECT symbol, trade_date, vol_5, vol_21, vol_63,
  CASE WHEN v63 <> 0 THEN v5 / v63 END AS vol_ratio,
  CASE WHEN count(vol_21) OVER y >= 126 AND stddev_samp(vol_21) OVER y > 0
       THEN (vol_21 - avg(vol_21) OVER y) / stddev_samp(vol_21) OVER y END AS vol_z
FROM v WINDOW y AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
