-- One correlation graph per hopping 60-row window stepped by 20 rows.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, ln(close) - ln(lag(close) OVER w) AS log_ret FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), cal AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) - 1 AS i FROM (SELECT DISTINCT trade_date FROM r)),
n AS (SELECT count(*) AS n FROM cal),
win AS (SELECT s, (SELECT trade_date FROM cal WHERE i = s + 59) AS graph_date FROM range(0, (SELECT n FROM n), 20) t(s) WHERE s < (SELECT n FROM n) - 60),
rw AS (SELECT w.graph_date, r.symbol, r.trade_date, r.log_ret FROM r JOIN cal USING (trade_date) JOIN win w ON cal.i >= w.s AND cal.i < w.s + 60
       WHERE r.log_ret IS NOT NULL AND r.symbol <> 'MKTX'),
pc AS (
  SELECT a.graph_date, a.symbol AS sa, b.symbol AS sb, count(*) AS n,
    CASE WHEN stddev_samp(a.log_ret) > 0 AND stddev_samp(b.log_ret) > 0
         THEN covar_samp(a.log_ret, b.log_ret) / (stddev_samp(a.log_ret) * stddev_samp(b.log_ret)) END AS corr
  FROM rw a JOIN rw b ON a.graph_date = b.graph_date AND a.trade_date = b.trade_date AND a.symbol < b.symbol
  GROUP BY ALL
), e AS (SELECT * FROM pc WHERE n >= 2 AND abs(corr) > 0.3)
SELECT graph_date, sa AS src, sb AS dst, abs(corr) AS weight FROM e
UNION ALL SELECT graph_date, sb, sa, abs(corr) FROM e
