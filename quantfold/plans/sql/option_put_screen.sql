-- Put closest to delta -0.20 and call closest to 0.25, 20 to 45 days out.
WITH q AS (
  SELECT *, CASE WHEN lower(trim(kind)) IN ('put', 'p') THEN 'put' WHEN lower(trim(kind)) IN ('call', 'c') THEN 'call' END AS k,
         CAST(quote_ts AS DATE) AS quote_date FROM option_quotes
), e AS (
  SELECT * FROM q WHERE k IS NOT NULL AND date_diff('day', quote_date, expiry) BETWEEN 20 AND 45 AND bid <= ask
)
SELECT symbol, quote_date, k AS kind, quote_id, strike, delta, expiry, CAST(floor(100000 / (strike * 100)) AS BIGINT) AS quantity
FROM e QUALIFY row_number() OVER (PARTITION BY symbol, quote_date, k
  ORDER BY abs(delta - CASE WHEN k = 'put' THEN -0.20 ELSE 0.25 END), quote_id) = 1
