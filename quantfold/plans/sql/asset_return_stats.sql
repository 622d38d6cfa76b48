-- Annualised return, volatility, Sharpe, corrected moments and growth per symbol.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, count(ret) AS n, avg(ret) * 252 AS ann_return, stddev_samp(ret) * sqrt(252) AS ann_vol,
  CASE WHEN stddev_samp(ret) > 0 THEN avg(ret) * 252 / (stddev_samp(ret) * sqrt(252)) END AS sharpe,
  CASE WHEN count(ret) >= 3 AND stddev_pop(ret) > 0 THEN skewness(ret) END AS skew,
  CASE WHEN count(ret) >= 4 AND stddev_pop(ret) > 0 THEN kurtosis(ret) END AS kurt,
  exp(sum(ln(1 + ret))) AS growth
FROM r WHERE ret IS NOT NULL GROUP BY symbol
