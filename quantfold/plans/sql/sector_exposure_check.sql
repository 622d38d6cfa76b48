-- Sector weights of each stored portfolio by cost value, flagged above 40%.
WITH p AS (
  SELECT portfolio_id, upper(trim(ticker)) AS symbol, quantity * pru AS value FROM positions
  WHERE pru IS NOT NULL AND quantity > 0
), s AS (
  SELECT portfolio_id, coalesce(sec.sector, 'Unknown') AS sector, sum(value) AS value
  FROM p LEFT JOIN securities sec USING (symbol) GROUP BY ALL
), t AS (SELECT *, sum(value) OVER (PARTITION BY portfolio_id) AS total FROM s)
SELECT portfolio_id, sector, value, value / total AS weight, value / total > 0.40 AS breach FROM t WHERE total <> 0
