-- Return features split by time, scaled by median and interquartile range of the training part.
WITH f AS (
-- Log returns over 1, 5 and 21 rows and momentum over forward-filled closes.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), p AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p FROM c
)
SELECT symbol, trade_date,
  ln(close) - ln(lag(close, 1) OVER w) AS log_ret_1,
  ln(close) - ln(lag(close, 5) OVER w) AS log_ret_5,
  ln(close) - ln(lag(close, 21) OVER w) AS log_ret_21,
  p / lag(p, 5) OVER w - 1 AS mom_5,
  p / lag(p, 21) OVER w - 1 AS mom_21
FROM p WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), n AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS i, count(*) OVER (PARTITION BY symbol) AS n
  FROM f WHERE log_ret_1 + log_ret_5 + log_ret_21 + mom_5 + mom_21 IS NOT NULL
), s AS (
  SELECT *, CASE WHEN i <= 70 * n // 100 THEN 'train' WHEN i <= 70 * n // 100 + 15 * n // 100 THEN 'val' ELSE 'test' END AS split
  FROM n
), v AS (
  UNPIVOT (SELECT symbol, trade_date, split, log_ret_1, log_ret_5, log_ret_21, mom_5, mom_21 FROM s)
  ON log_ret_1, log_ret_5, log_ret_21, mom_5, mom_21 INTO NAME feature VALUE x
), q AS (
  SELECT symbol, feature, median(x) AS m, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS spread
  FROM v WHERE split = 'train' GROUP BY ALL
), z AS (
  SELECT symbol, trade_date, split, feature,
         greatest(least((x - m) / CASE WHEN spread > 0 THEN spread ELSE 1 END, 10), -10) AS z
  FROM v JOIN q USING (symbol, feature)
)
SELECT symbol, trade_date, split,
       max(z) FILTER (feature = 'log_ret_1') AS log_ret_1, max(z) FILTER (feature = 'log_ret_5') AS log_ret_5,
       max(z) FILTER (feature = 'log_ret_21') AS log_ret_21, max(z) FILTER (feature = 'mom_5') AS mom_5,
       max(z) FILTER (feature = 'mom_21') AS mom_21
FROM z GROUP BY ALL
