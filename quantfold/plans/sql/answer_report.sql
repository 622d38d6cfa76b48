WITH s AS (
  SELECT a.answer_id, UNNEST(a.source_ids) AS sid FROM model_answers a
), v AS (
  SELECT s.answer_id,
         COUNT(*) FILTER (WHERE TRIM(ar.ticker) IS NOT NULL AND TRIM(ar.ticker) <> '' AND TRIM(ar.ticker) <> 'N/A') AS n_verified
  FROM s LEFT JOIN articles ar
    ON ar.article_id = TRY_CAST(regexp_extract(s.sid, '^news_(\d+)$', 1) AS BIGINT)
  GROUP BY s.answer_id
), c AS (
  SELECT answer_id, len(source_ids) AS n_sources,
         len(list_distinct(list_filter(list_transform(regexp_extract_all(response, '(?i)\bsource\s+(\d+)\b', 1), lambda x: TRY_CAST(x AS INT)),
                                       lambda x: x IS NOT NULL AND x >= 1 AND x <= len(source_ids)))) AS n_cited
  FROM model_answers
), per AS (
  SELECT a.answer_id,
         COALESCE(len(a.source_ids), 0) AS n_sources,
         COALESCE(v.n_verified, 0) AS n_verified,
         length(COALESCE(a.response, '')) AS n_chars,
         CASE WHEN c.n_sources IS NULL THEN 'low' WHEN c.n_cited >= 4 THEN 'high' WHEN c.n_cited >= 2 THEN 'medium'
              WHEN c.n_cited = 1 THEN 'low' WHEN c.n_sources >= 2 THEN 'medium' ELSE 'low' END AS confidence
  FROM model_answers a LEFT JOIN v ON v.answer_id = a.answer_id JOIN c ON c.answer_id = a.answer_id
)
SELECT COUNT(*) AS n_answers, AVG(n_sources) AS mean_sources, AVG(n_verified) AS mean_verified_sources,
       AVG(n_chars) AS mean_answer_chars,
       COUNT(*) FILTER (WHERE confidence = 'high') AS n_high,
       COUNT(*) FILTER (WHERE confidence = 'medium') AS n_medium,
       COUNT(*) FILTER (WHERE confidence = 'low') AS n_low
FROM per
