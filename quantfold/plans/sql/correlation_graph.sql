-- Edges both ways between symbols whose return correlation exceeds 0.3 in absolute value.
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
), d AS (SELECT * FROM pc WHERE n >= 2 AND corr IS NOT NULL)
SELECT sa AS src, sb AS dst, abs(corr) AS weight, CAST(sign(corr) AS INT) AS sign FROM d WHERE abs(corr) > 0.3
UNION ALL
SELECT sb AS src, sa AS dst, abs(corr) AS weight, CAST(sign(corr) AS INT) AS sign FROM d WHERE abs(corr) > 0.3
