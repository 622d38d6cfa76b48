-- Reciprocal rank fusion of headline-only and full-text BM25 hits, top 30.
WITH news AS (
  SELECT *, CASE WHEN summary IS NULL THEN trim(headline) ELSE trim(headline || '. ' || summary) END AS text
  FROM articles WHERE trim(coalesce(headline, '')) <> ''
), nd AS (
  SELECT *, coalesce(nullif(dedup_hash, ''), 'news_' || coalesce(nullif(trim(ticker), ''), 'UNKNOWN') || '_' ||
    coalesce(CASE WHEN microsecond(published_at) % 1000000 = 0 THEN strftime(published_at, '%Y-%m-%dT%H:%M:%S')
                  ELSE strftime(published_at, '%Y-%m-%dT%H:%M:%S.%f') END, '') || '_' || substr(md5(text), 1, 8)) AS doc_id
  FROM news
), docs AS (
  SELECT doc_id, article_id, coalesce(nullif(upper(trim(ticker)), ''), 'UNKNOWN') AS ticker, published_at, source, text, headline
  FROM nd QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY article_id) = 1
), tok_a AS (SELECT doc_id, list_filter(string_split_regex(lower(regexp_replace(trim(headline), '[^A-Za-z0-9_\s$%.\-]', ' ', 'g')), '\s+'), lambda x: x <> '') AS t FROM docs),
post_a AS (
  SELECT doc_id, term, count(*) AS tf, any_value(len) AS len FROM (SELECT doc_id, unnest(t) AS term, len(t) AS len FROM tok_a) GROUP BY ALL
), st_a AS (SELECT count(*) AS n, avg(len(t)) AS avgdl FROM tok_a),
dfs_a AS (SELECT term, count(*) AS df FROM post_a GROUP BY term),
raw_a AS (SELECT term, ln(((SELECT n FROM st_a) - df + 0.5) / (df + 0.5)) AS idf FROM dfs_a),
idf_a AS (SELECT term, CASE WHEN idf < 0 THEN 0.25 * (SELECT avg(idf) FROM raw_a) ELSE idf END AS idf FROM raw_a),
qt_a AS (SELECT question_id, unnest(list_filter(string_split_regex(lower(regexp_replace(text, '[^A-Za-z0-9_\s$%.\-]', ' ', 'g')), '\s+'), lambda x: x <> '')) AS term FROM questions),
sc_a AS (
  SELECT question_id, doc_id, sum(idf * tf * 2.5 / (tf + 1.5 * (1 - 0.75 + 0.75 * len / (SELECT avgdl FROM st_a)))) AS score
  FROM qt_a JOIN idf_a USING (term) JOIN post_a USING (term) GROUP BY ALL HAVING score > 0
), hits_a AS (
  SELECT question_id, doc_id, score, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id) AS INT) AS rank FROM sc_a
  QUALIFY rank <= 15
), tok_b AS (SELECT doc_id, list_filter(string_split_regex(lower(regexp_replace(text, '[^A-Za-z0-9_\s$%.\-]', ' ', 'g')), '\s+'), lambda x: x <> '') AS t FROM docs),
post_b AS (
  SELECT doc_id, term, count(*) AS tf, any_value(len) AS len FROM (SELECT doc_id, unnest(t) AS term, len(t) AS len FROM tok_b) GROUP BY ALL
), st_b AS (SELECT count(*) AS n, avg(len(t)) AS avgdl FROM tok_b),
dfs_b AS (SELECT term, count(*) AS df FROM post_b GROUP BY term),
raw_b AS (SELECT term, ln(((SELECT n FROM st_b) - df + 0.5) / (df + 0.5)) AS idf FROM dfs_b),
idf_b AS (SELECT term, CASE WHEN idf < 0 THEN 0.25 * (SELECT avg(idf) FROM raw_b) ELSE idf END AS idf FROM raw_b),
qt_b AS (SELECT question_id, unnest(list_filter(string_split_regex(lower(regexp_replace(text, '[^A-Za-z0-9_\s$%.\-]', ' ', 'g')), '\s+'), lambda x: x <> '')) AS term FROM questions),
sc_b AS (
  SELECT question_id, doc_id, sum(idf * tf * 2.5 / (tf + 1.5 * (1 - 0.75 + 0.75 * len / (SELECT avgdl FROM st_b)))) AS score
  FROM qt_b JOIN idf_b USING (term) JOIN post_b USING (term) GROUP BY ALL HAVING score > 0
), hits_b AS (
  SELECT question_id, doc_id, score, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id) AS INT) AS rank FROM sc_b
  QUALIFY rank <= 15
), u AS (SELECT question_id, doc_id, rank, 0 AS l FROM hits_a UNION ALL SELECT question_id, doc_id, rank, 1 AS l FROM hits_b),
f AS (SELECT question_id, doc_id, sum(1.0 / (60 + rank)) AS fused, min(l * 1000 + rank) AS first_pos FROM u GROUP BY ALL)
SELECT question_id, doc_id, fused, CAST(row_number() OVER (PARTITION BY question_id ORDER BY fused DESC, first_pos, doc_id) AS INT) AS rank
FROM f QUALIFY rank <= 30
