-- Clean bar table: latest ingestion per key, version count and validity.
WITH v AS (SELECT symbol, trade_date, count(DISTINCT ingested_at) AS n_versions FROM price_bars GROUP BY ALL),
latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
)
SELECT l.symbol, l.trade_date, open_price, high_price, low_price, close_price, adj_close, volume, ingested_at,
  CAST(n_versions AS INT) AS n_versions,
  coalesce(close_price > 0 AND open_price > 0 AND high_price > 0 AND low_price > 0 AND low_price <= high_price, false) AS is_valid
FROM latest l JOIN v USING (symbol, trade_date)
