-- Fifty equal-width amount bins per class.
WITH u AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
x AS (SELECT label, amount FROM u WHERE amount IS NOT NULL),
b AS (SELECT label, min(amount) AS lo, max(amount) AS hi, (max(amount) - min(amount)) / 50 AS w FROM x GROUP BY label),
grid AS (SELECT label, lo, hi, w, CAST(unnest(CASE WHEN w > 0 THEN range(0, 50) ELSE [0] END) AS INT) AS bin FROM b)
SELECT CAST(g.label AS INT) AS label, g.bin, g.lo + g.bin * g.w AS lower, CASE WHEN g.w > 0 THEN g.lo + (g.bin + 1) * g.w ELSE g.hi END AS upper,
  (SELECT count(*) FROM x WHERE x.label = g.label AND (g.w = 0 OR (x.amount >= g.lo + g.bin * g.w
      AND (x.amount < g.lo + (g.bin + 1) * g.w OR (g.bin = 49 AND x.amount <= g.hi))))) AS count
FROM grid g
