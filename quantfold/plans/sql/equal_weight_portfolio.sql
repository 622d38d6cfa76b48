-- Equal-weight, no-cost daily return and value over the symbols present each day.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), d AS (
  SELECT trade_date, count(ret) AS n, avg(ret) AS ret FROM r WHERE symbol <> 'MKTX' AND ret IS NOT NULL GROUP BY trade_date
)
SELECT trade_date, n, ret, 100 * exp(sum(ln(1 + ret)) OVER (ORDER BY trade_date)) AS value FROM d
