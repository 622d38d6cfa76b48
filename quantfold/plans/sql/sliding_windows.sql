-- Overlapping 30-return windows per symbol and temporal split.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), x AS (
  SELECT symbol, trade_date, log_ret, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM r WHERE log_ret IS NOT NULL
), s AS (
  SELECT *, CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train' WHEN i < floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'val' ELSE 'test' END AS split FROM x
), q AS (
  SELECT symbol, split, trade_date AS end_date,
    list(log_ret) OVER (PARTITION BY symbol, split ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS seq
  FROM s
)
SELECT * FROM q WHERE len(seq) = 30
