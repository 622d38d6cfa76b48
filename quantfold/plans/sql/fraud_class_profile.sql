-- Count, share and mean amount per class, and size and fraud rate per merchant.
WITH u AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1), n AS (SELECT count(*) AS n FROM u)
SELECT 'class' AS level, CAST(label AS VARCHAR) AS "group", count(*) AS n, count(*) / (SELECT n FROM n) AS share,
  avg(amount) AS mean_amount, CAST(label AS DOUBLE) AS fraud_rate FROM u GROUP BY label
UNION ALL
SELECT 'merchant', CAST(merchant_id AS VARCHAR), count(*), count(*) / (SELECT n FROM n), avg(amount), avg(label) FROM u GROUP BY merchant_id
