-- Runs of equal crisis-rule labels on the benchmark.
WITH latest AS (
  SELECT * FROM price_bars WHERE symbol = 'MKTX'
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), v AS (
  SELECT *, CASE WHEN count(log_ret) OVER f = 5 THEN stddev_samp(log_ret) OVER f * sqrt(252) END AS vol
  FROM r WINDOW f AS (ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), lab AS (
  SELECT trade_date, ret, CAST(CASE WHEN vol > 0.25 THEN 0 ELSE 1 END AS INT) AS regime FROM v WHERE vol IS NOT NULL
), chg AS (
  SELECT *, CASE WHEN lag(regime) OVER (ORDER BY trade_date) = regime THEN 0 ELSE 1 END AS c FROM lab
), runs AS (
  SELECT *, sum(c) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM chg
), ep AS (
  SELECT run, min(trade_date) AS start_date, max(trade_date) AS end_date, any_value(regime) AS regime, count(*) AS length
  FROM runs GROUP BY run
)
SELECT start_date, end_date, regime, length FROM ep
