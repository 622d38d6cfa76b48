-- Historical VaR, CVaR and population skew and kurtosis of simple returns.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), x AS (
  SELECT symbol, ret, quantile_cont(ret, 0.05) OVER (PARTITION BY symbol) AS q,
         avg(ret) OVER (PARTITION BY symbol) AS m FROM r WHERE ret IS NOT NULL
)
SELECT symbol, any_value(q) AS var_5, avg(CASE WHEN ret <= q THEN ret END) AS cvar_5,
  CASE WHEN stddev_pop(ret) > 0 THEN avg(pow(ret - m, 3)) / pow(avg(pow(ret - m, 2)), 1.5) END AS skew_pop,
  CASE WHEN stddev_pop(ret) > 0 THEN avg(pow(ret - m, 4)) / pow(avg(pow(ret - m, 2)), 2) - 3 END AS kurt_pop
FROM x GROUP BY symbol
