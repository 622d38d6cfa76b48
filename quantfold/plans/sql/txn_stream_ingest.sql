-- Distinct transactions with normalised channel and the lateness flag.
WITH u AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
m AS (SELECT *, max(event_ts) OVER (ORDER BY ingest_ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM u)
SELECT txn_id, event_ts, ingest_ts, card_id, merchant_id, lower(trim(channel)) AS channel, amount, label,
  coalesce(event_ts < prior - INTERVAL 1 HOUR, false) AS is_late FROM m
