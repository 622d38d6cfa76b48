-- Dates on which every retained (at most 5% missing) symbol has a close.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), nd AS (SELECT count(DISTINCT trade_date) AS n FROM c),
kept AS (SELECT symbol FROM c GROUP BY symbol HAVING 1 - count(close) / (SELECT n FROM nd) <= 0.05),
p AS (SELECT c.* FROM c JOIN kept USING (symbol)),
full_dates AS (SELECT trade_date FROM p GROUP BY trade_date HAVING count(close) = (SELECT count(*) FROM kept))
SELECT symbol, trade_date, close FROM p JOIN full_dates USING (trade_date)
