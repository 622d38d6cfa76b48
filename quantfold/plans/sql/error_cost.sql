-- Cost of the rule under the two conventions.
WITH u AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
t AS (SELECT *, -v14 AS s, CAST(-v14 > 2.5 AS INT) AS pred FROM u WHERE amount IS NOT NULL AND v1 IS NOT NULL AND v2 IS NOT NULL AND v3 IS NOT NULL AND v4 IS NOT NULL AND v5 IS NOT NULL AND v6 IS NOT NULL AND v7 IS NOT NULL AND v8 IS NOT NULL AND v9 IS NOT NULL AND v10 IS NOT NULL AND v11 IS NOT NULL AND v12 IS NOT NULL AND v13 IS NOT NULL AND v14 IS NOT NULL AND v15 IS NOT NULL AND v16 IS NOT NULL AND v17 IS NOT NULL AND v18 IS NOT NULL AND v19 IS NOT NULL AND v20 IS NOT NULL AND v21 IS NOT NULL AND v22 IS NOT NULL AND v23 IS NOT NULL AND v24 IS NOT NULL AND v25 IS NOT NULL AND v26 IS NOT NULL AND v27 IS NOT NULL AND v28 IS NOT NULL), c AS (SELECT count(*) FILTER (WHERE pred = 1 AND label = 0) AS fp, count(*) FILTER (WHERE pred = 0 AND label = 1) AS fn FROM t)
SELECT 'a' AS convention, fp, fn, fp * 1.0 + fn * 200.0 AS cost FROM c
UNION ALL SELECT 'b', fp, fn, fp * 10.0 + fn * 500.0 FROM c
