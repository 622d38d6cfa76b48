-- Spearman correlation of 21-row momentum with the next day's return, per symbol.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), s AS (
  SELECT symbol, close / lag(close, 21) OVER w - 1 AS signal, lead(ret, 1) OVER w AS target
  FROM r WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), k AS (
  SELECT symbol, rank() OVER (PARTITION BY symbol ORDER BY signal) + (count(*) OVER (PARTITION BY symbol, signal) - 1) / 2.0 AS rs,
         rank() OVER (PARTITION BY symbol ORDER BY target) + (count(*) OVER (PARTITION BY symbol, target) - 1) / 2.0 AS rt
  FROM s WHERE signal IS NOT NULL AND target IS NOT NULL
)
SELECT symbol, count(*) AS n,
  CASE WHEN count(*) >= 10 AND stddev_samp(rs) > 0 AND stddev_samp(rt) > 0 THEN corr(rs, rt) ELSE 0 END AS ic
FROM k GROUP BY symbol
