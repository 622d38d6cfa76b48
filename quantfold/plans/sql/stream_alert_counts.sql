-- Final confusion counts and cost of the fixed alert rule per stream key and overall.
WITH u AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
a AS (SELECT CAST(card_id % 4 AS INT) AS stream_key, -v14 > 2.5 AS alert, label FROM u WHERE v14 IS NOT NULL),
c AS (SELECT stream_key, count(*) FILTER (WHERE alert AND label = 1) AS tp, count(*) FILTER (WHERE alert AND label = 0) AS fp,
             count(*) FILTER (WHERE NOT alert AND label = 1) AS fn, count(*) FILTER (WHERE NOT alert AND label = 0) AS tn FROM a GROUP BY ALL),
t AS (SELECT * FROM c UNION ALL SELECT -1, sum(tp), sum(fp), sum(fn), sum(tn) FROM c)
SELECT stream_key, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
  10.0 * fp + 500.0 * fn AS cost FROM t
