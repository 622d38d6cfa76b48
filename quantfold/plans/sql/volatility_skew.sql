-- Daily put-minus-call IV skew near delta -0.25 / 0.25 and its trailing percentile.
WITH q AS (
  SELECT *, CASE WHEN lower(trim(kind)) IN ('put', 'p') THEN 'put' WHEN lower(trim(kind)) IN ('call', 'c') THEN 'call' END AS k,
         CAST(quote_ts AS DATE) AS quote_date FROM option_quotes WHERE iv IS NOT NULL
), b AS (
  SELECT * FROM q WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY symbol, quote_date, k
    ORDER BY abs(delta - CASE WHEN k = 'put' THEN -0.25 ELSE 0.25 END), quote_id) = 1
), w AS (
  SELECT symbol, quote_date, max(CASE WHEN k = 'put' THEN iv END) AS put_iv, max(CASE WHEN k = 'call' THEN iv END) AS call_iv
  FROM b GROUP BY ALL HAVING put_iv IS NOT NULL AND call_iv IS NOT NULL
), s AS (
  SELECT *, put_iv - call_iv AS skew,
    list(put_iv - call_iv) OVER (PARTITION BY symbol ORDER BY quote_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING) AS h FROM w
)
SELECT symbol, quote_date, put_iv, call_iv, skew,
  CASE WHEN len(h) > 0 THEN len(list_filter(h, lambda x: x <= skew)) / len(h) END AS skew_pct FROM s
