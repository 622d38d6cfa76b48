-- Lag-1 and lag-5 autocorrelation of log returns over the 63 rows before each row.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), l AS (
  SELECT *, lag(log_ret, 1) OVER w AS l1, lag(log_ret, 5) OVER w AS l5
  FROM r WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), m AS (
  SELECT *, CASE WHEN l1 IS NOT NULL THEN log_ret END AS x1, CASE WHEN log_ret IS NOT NULL THEN l1 END AS y1,
            CASE WHEN l5 IS NOT NULL THEN log_ret END AS x5, CASE WHEN log_ret IS NOT NULL THEN l5 END AS y5
  FROM l
)
SELECT symbol, trade_date,
  CASE WHEN count(x1) OVER f >= 3 AND stddev_samp(x1) OVER f > 0 AND stddev_samp(y1) OVER f > 0
       THEN covar_samp(x1, y1) OVER f / (stddev_samp(x1) OVER f * stddev_samp(y1) OVER f) END AS ac_1,
  CASE WHEN count(x5) OVER f >= 3 AND stddev_samp(x5) OVER f > 0 AND stddev_samp(y5) OVER f > 0
       THEN covar_samp(x5, y5) OVER f / (stddev_samp(x5) OVER f * stddev_samp(y5) OVER f) END AS ac_5
FROM m WINDOW f AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 63 PRECEDING AND 1 PRECEDING)
