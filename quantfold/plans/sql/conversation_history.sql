-- The last six turns of a user's conversation before each question.
WITH e AS (
  SELECT q.question_id, p.question_id AS earlier_id, p.asked_at, p.text,
         (SELECT arg_max(a.response, (a.created_at, a.answer_id)) FROM model_answers a
          WHERE a.question_id = p.question_id AND a.created_at < q.asked_at) AS response
  FROM questions q JOIN questions p
    ON p.user_id = q.user_id AND (p.asked_at, p.question_id) < (q.asked_at, q.question_id)
), t AS (
  SELECT question_id, asked_at, earlier_id, 0 AS k, 'User: ' || text AS said FROM e
  UNION ALL
  SELECT question_id, asked_at, earlier_id, 1, 'Assistant: ' || response FROM e WHERE response IS NOT NULL
), l AS (
  SELECT question_id, list(said ORDER BY asked_at, earlier_id, k)[-6:] AS turns FROM t GROUP BY question_id
)
SELECT question_id, user_id, coalesce(len(turns), 0) AS n_turns, coalesce(turns, []) AS turns
FROM questions LEFT JOIN l USING (question_id)
