-- History length, gaps and negative closes per requested symbol.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), a AS (
  SELECT symbol, count(*) AS n_rows, count(CASE WHEN close_price IS NULL OR close_price <= 0 THEN 1 END) AS n_null,
         count(CASE WHEN close_price < 0 THEN 1 END) AS n_negative FROM latest GROUP BY symbol
), j AS (
  SELECT s.symbol, coalesce(n_rows, 0) AS n_rows, coalesce(n_null, 0) AS n_null, coalesce(n_negative, 0) AS n_negative
  FROM securities s LEFT JOIN a USING (symbol)
)
SELECT *, CASE WHEN n_rows > 0 THEN n_null / n_rows ELSE 0 END AS null_share,
  CASE WHEN n_rows < 252 THEN 'error'
       WHEN n_negative > 0 OR (CASE WHEN n_rows > 0 THEN n_null / n_rows ELSE 0 END) > 0.05 THEN 'warning'
       ELSE 'ok' END AS status
FROM j
