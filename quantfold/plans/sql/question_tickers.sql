-- Runs of 2 to 5 ASCII capitals per question, distinct in first-seen order.
WITH m AS (SELECT question_id, regexp_extract_all(text, '[A-Z]+') AS runs FROM questions),
u AS (SELECT question_id, r, i FROM m, unnest(runs) WITH ORDINALITY AS t(r, i) WHERE length(r) BETWEEN 2 AND 5),
f AS (SELECT question_id, r, min(i) AS i FROM u GROUP BY ALL),
l AS (SELECT question_id, list(r ORDER BY i) AS tickers FROM f GROUP BY question_id)
SELECT q.question_id, coalesce(tickers, []) AS tickers, CAST(len(coalesce(tickers, [])) AS INT) AS n_tickers
FROM questions q LEFT JOIN l USING (question_id)
