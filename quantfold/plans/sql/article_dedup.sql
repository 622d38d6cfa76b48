-- One row per content hash, keeping the earliest-published copy.
WITH a AS (SELECT *, coalesce(dedup_hash, CAST(article_id AS VARCHAR)) AS group_key FROM articles)
SELECT group_key, arg_min(article_id, (published_at IS NULL, published_at, article_id)) AS article_id,
  arg_min(published_at, (published_at IS NULL, published_at, article_id)) AS published_at,
  arg_min(source, (published_at IS NULL, published_at, article_id)) AS source, count(*) AS n_copies
FROM a GROUP BY group_key
