-- Compounded monthly and yearly returns with each year's best and worst month.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), m AS (
  SELECT symbol, CAST(year(trade_date) AS INT) AS year, CAST(month(trade_date) AS INT) AS month,
         exp(sum(ln(1 + ret))) - 1 AS month_return
  FROM r WHERE ret IS NOT NULL GROUP BY ALL
)
SELECT *, exp(sum(ln(1 + month_return)) OVER y) - 1 AS year_return,
  max(month_return) OVER y AS best_month, min(month_return) OVER y AS worst_month
FROM m WINDOW y AS (PARTITION BY symbol, year)
