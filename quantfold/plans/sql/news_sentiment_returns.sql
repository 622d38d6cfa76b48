-- Mean return 1 and 5 closes after the first close that follows a news document, per symbol and tone.
WITH news AS (
  SELECT *, CASE WHEN summary IS NULL THEN trim(headline) ELSE trim(headline || '. ' || summary) END AS text
  FROM articles WHERE trim(coalesce(headline, '')) <> ''
), nd AS (
  SELECT *, coalesce(nullif(dedup_hash, ''), 'news_' || coalesce(nullif(trim(ticker), ''), 'UNKNOWN') || '_' ||
    coalesce(CAST(published_at AS VARCHAR), '') || '_' || md5(text)) AS doc_id
  FROM news
), docs AS (
  SELECT article_id, upper(trim(ticker)) AS symbol, CAST(published_at AS DATE) AS day, coalesce(nullif(lower(trim(sentiment_final)), ''), 'none') AS sentiment
  FROM nd QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY article_id) = 1
), latest AS (
  SELECT symbol, trade_date, close_price AS close FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, lead(close) OVER w / close - 1 AS r1, lead(close, 5) OVER w / close - 1 AS r5
  FROM latest WHERE close > 0 AND isfinite(close) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), hit AS (
  SELECT d.article_id, d.symbol, d.sentiment, r1, r5 FROM docs d JOIN c ON c.symbol = d.symbol AND c.trade_date > d.day AND c.trade_date <= d.day + 7
  QUALIFY row_number() OVER (PARTITION BY d.article_id ORDER BY c.trade_date) = 1
)
SELECT coalesce(symbol, '*') AS symbol, sentiment, count(*) AS n_news, avg(r1) AS mean_return_1, avg(r5) AS mean_return_5
FROM hit GROUP BY GROUPING SETS ((symbol, sentiment), (sentiment))
