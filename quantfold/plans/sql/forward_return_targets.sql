-- Sum of the next five log returns and its per-symbol z-score.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), f AS (
  SELECT symbol, trade_date, sum(log_ret) OVER a AS fwd_5, count(log_ret) OVER a AS n,
         row_number() OVER w AS rn
  FROM r WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
                a AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
), k AS (SELECT * FROM f WHERE n = 5 AND rn >= 5)
SELECT symbol, trade_date, fwd_5,
  (fwd_5 - avg(fwd_5) OVER s) / (stddev_pop(fwd_5) OVER s + 1e-8) AS fwd_5_z
FROM k WINDOW s AS (PARTITION BY symbol)
