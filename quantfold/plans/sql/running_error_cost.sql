-- Cumulative error cost in event order.
WITH u AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
s AS (SELECT txn_id, event_ts, CASE WHEN -v14 > 2.5 AND label = 0 THEN 10.0 WHEN NOT (-v14 > 2.5) AND label = 1 THEN 500.0 ELSE 0.0 END AS step_cost
      FROM u WHERE v14 IS NOT NULL)
SELECT *, sum(step_cost) OVER (ORDER BY event_ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_cost FROM s
