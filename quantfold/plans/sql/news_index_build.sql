-- News documents, one per doc_id (the smallest article_id wins).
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
)
SELECT doc_id, article_id, ticker, published_at, source, text FROM docs
