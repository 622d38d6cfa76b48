-- Degree per node and edge count, density and mean weight of the static graph.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), pc AS (
  SELECT a.symbol AS sa, b.symbol AS sb, count(*) AS n,
    CASE WHEN stddev_samp(a.log_ret) > 0 AND stddev_samp(b.log_ret) > 0
         THEN covar_samp(a.log_ret, b.log_ret) / (stddev_samp(a.log_ret) * stddev_samp(b.log_ret)) END AS corr
  FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
  WHERE a.log_ret IS NOT NULL AND b.log_ret IS NOT NULL AND a.symbol <> 'MKTX' AND b.symbol <> 'MKTX'
  GROUP BY a.symbol, b.symbol
), d AS (SELECT * FROM pc WHERE n >= 2 AND corr IS NOT NULL), e AS (SELECT * FROM d WHERE abs(corr) > 0.3),
nodes AS (SELECT DISTINCT symbol FROM r WHERE log_ret IS NOT NULL AND symbol <> 'MKTX'),
deg AS (SELECT s AS symbol, count(*) AS degree FROM (SELECT sa AS s FROM e UNION ALL SELECT sb FROM e) GROUP BY s),
g AS (SELECT count(*) AS n_edges, coalesce(avg(abs(corr)), 0) AS mean_weight FROM e),
nn AS (SELECT count(*) AS n FROM nodes)
SELECT symbol, coalesce(degree, 0) AS degree, n_edges,
  CASE WHEN n >= 2 THEN n_edges / (n * (n - 1) / 2) ELSE 0 END AS density, mean_weight
FROM nodes LEFT JOIN deg USING (symbol), g, nn
