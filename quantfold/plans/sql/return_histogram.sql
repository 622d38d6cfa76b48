-- Sixty equal-width bins of daily simple returns per symbol.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), x AS (SELECT symbol, ret FROM r WHERE ret IS NOT NULL),
b AS (SELECT symbol, min(ret) AS lo, max(ret) AS hi, (max(ret) - min(ret)) / 60 AS w FROM x GROUP BY symbol),
grid AS (
  SELECT symbol, lo, hi, w, CAST(unnest(CASE WHEN w > 0 THEN range(0, 60) ELSE [0] END) AS INT) AS bin FROM b
)
SELECT g.symbol, g.bin, g.lo + g.bin * g.w AS lower,
  CASE WHEN g.w > 0 THEN g.lo + (g.bin + 1) * g.w ELSE g.hi END AS upper,
  (SELECT count(*) FROM x WHERE x.symbol = g.symbol AND (g.w = 0 OR (x.ret >= g.lo + g.bin * g.w
      AND (x.ret < g.lo + (g.bin + 1) * g.w OR (g.bin = 59 AND x.ret <= g.hi))))) AS count
FROM grid g
