-- Annualised mean per symbol and sample covariance for each ordered pair.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), m AS (SELECT symbol, avg(ret) * 252 AS mean_a FROM r GROUP BY symbol)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, any_value(m.mean_a) AS mean_a, covar_samp(a.ret, b.ret) * 252 AS cov
FROM r a JOIN r b ON a.trade_date = b.trade_date JOIN m ON m.symbol = a.symbol
GROUP BY a.symbol, b.symbol
