-- Sources each stored answer cites, and a confidence rating from the count.
WITH a AS (
  SELECT answer_id, source_ids, CAST(len(source_ids) AS INT) AS n_sources,
    list_sort(list_distinct(list_filter(list_transform(regexp_extract_all(response, '(?i)\bsource\s+(\d+)\b', 1), lambda x: TRY_CAST(x AS INT)),
      lambda x: x IS NOT NULL AND x >= 1 AND x <= len(source_ids)))) AS c
  FROM model_answers
), b AS (SELECT answer_id, n_sources, CASE WHEN source_ids IS NULL THEN [] ELSE coalesce(c, []) END AS cited FROM a)
SELECT answer_id, n_sources, cited, CAST(len(cited) AS INT) AS n_cited,
  CASE WHEN n_sources IS NULL THEN 'low' WHEN len(cited) >= 4 THEN 'high' WHEN len(cited) >= 2 THEN 'medium'
       WHEN len(cited) = 1 THEN 'low' WHEN n_sources >= 2 THEN 'medium' ELSE 'low' END AS confidence
FROM b
