-- ROC area (ties half) and KS of the score -v14.
WITH u AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
t AS (SELECT *, -v14 AS s, CAST(-v14 > 2.5 AS INT) AS pred FROM u WHERE amount IS NOT NULL AND v1 IS NOT NULL AND v2 IS NOT NULL AND v3 IS NOT NULL AND v4 IS NOT NULL AND v5 IS NOT NULL AND v6 IS NOT NULL AND v7 IS NOT NULL AND v8 IS NOT NULL AND v9 IS NOT NULL AND v10 IS NOT NULL AND v11 IS NOT NULL AND v12 IS NOT NULL AND v13 IS NOT NULL AND v14 IS NOT NULL AND v15 IS NOT NULL AND v16 IS NOT NULL AND v17 IS NOT NULL AND v18 IS NOT NULL AND v19 IS NOT NULL AND v20 IS NOT NULL AND v21 IS NOT NULL AND v22 IS NOT NULL AND v23 IS NOT NULL AND v24 IS NOT NULL AND v25 IS NOT NULL AND v26 IS NOT NULL AND v27 IS NOT NULL AND v28 IS NOT NULL), d AS (SELECT s, sum(label) AS pos, count(*) - sum(label) AS neg FROM t GROUP BY s),
c AS (SELECT *, sum(pos) OVER (ORDER BY s DESC) AS cp, sum(neg) OVER (ORDER BY s DESC) AS cn,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM d)
SELECT CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN sum(pos * (N - cn) + 0.5 * pos * neg) / (any_value(P) * any_value(N)) END AS auc,
  CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN greatest(max(cp / P - cn / N), 0) END AS ks,
  CAST(any_value(P) AS BIGINT) AS n_pos, CAST(any_value(N) AS BIGINT) AS n_neg FROM c
