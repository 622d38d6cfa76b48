-- Confusion counts and per-class precision, recall and F1 of the rule -v14 > 2.5.
WITH u AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
t AS (SELECT *, -v14 AS s, CAST(-v14 > 2.5 AS INT) AS pred FROM u WHERE amount IS NOT NULL AND v1 IS NOT NULL AND v2 IS NOT NULL AND v3 IS NOT NULL AND v4 IS NOT NULL AND v5 IS NOT NULL AND v6 IS NOT NULL AND v7 IS NOT NULL AND v8 IS NOT NULL AND v9 IS NOT NULL AND v10 IS NOT NULL AND v11 IS NOT NULL AND v12 IS NOT NULL AND v13 IS NOT NULL AND v14 IS NOT NULL AND v15 IS NOT NULL AND v16 IS NOT NULL AND v17 IS NOT NULL AND v18 IS NOT NULL AND v19 IS NOT NULL AND v20 IS NOT NULL AND v21 IS NOT NULL AND v22 IS NOT NULL AND v23 IS NOT NULL AND v24 IS NOT NULL AND v25 IS NOT NULL AND v26 IS NOT NULL AND v27 IS NOT NULL AND v28 IS NOT NULL), c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp1, count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp1,
         count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn1, count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn1 FROM t
), r AS (
  SELECT 1 AS class, tp1 AS tp, fp1 AS fp, fn1 AS fn, tn1 AS tn FROM c UNION ALL SELECT 0, tn1, fn1, fp1, tp1 FROM c
), m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM r
)
SELECT CAST(class AS INT) AS class, tp, fp, fn, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
  (tp + tn) / (tp + fp + fn + tn) AS accuracy, avg(recall) OVER () AS balanced_accuracy FROM m
