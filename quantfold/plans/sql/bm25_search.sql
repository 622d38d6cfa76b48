-- Top 15 news documents per question by BM25 (k1 1.5, b 0.75).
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
), tok AS (SELECT doc_id, list_filter(string_split_regex(lower(regexp_replace(text, '[^A-Za-z0-9_\s$%.\-]', ' ', 'g')), '\s+'), lambda x: x <> '') AS t FROM docs),
post AS (
  SELECT doc_id, term, count(*) AS tf, any_value(len) AS len FROM (SELECT doc_id, unnest(t) AS term, len(t) AS len FROM tok) GROUP BY ALL
), st AS (SELECT count(*) AS n, avg(len(t)) AS avgdl FROM tok),
dfs AS (SELECT term, count(*) AS df FROM post GROUP BY term),
raw AS (SELECT term, ln(((SELECT n FROM st) - df + 0.5) / (df + 0.5)) AS idf FROM dfs),
idf AS (SELECT term, CASE WHEN idf < 0 THEN 0.25 * (SELECT avg(idf) FROM raw) ELSE idf END AS idf FROM raw),
qt AS (SELECT question_id, unnest(list_filter(string_split_regex(lower(regexp_replace(text, '[^A-Za-z0-9_\s$%.\-]', ' ', 'g')), '\s+'), lambda x: x <> '')) AS term FROM questions),
sc AS (
  SELECT question_id, doc_id, sum(idf * tf * 2.5 / (tf + 1.5 * (1 - 0.75 + 0.75 * len / (SELECT avgdl FROM st)))) AS score
  FROM qt JOIN idf USING (term) JOIN post USING (term) GROUP BY ALL HAVING score > 0
), hits AS (
  SELECT question_id, doc_id, score, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id) AS INT) AS rank FROM sc
  QUALIFY rank <= 15
)
SELECT * FROM hits
