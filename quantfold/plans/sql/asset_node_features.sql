-- Node features from each symbol's last 20 present log returns, plus a sector code.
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
), d AS (SELECT * FROM pc WHERE n >= 2 AND corr IS NOT NULL), l AS (
  SELECT symbol, log_ret FROM r WHERE log_ret IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 20
), f AS (
  SELECT symbol, count(*) AS n, avg(log_ret) AS mean_20, stddev_samp(log_ret) AS std_20, sum(log_ret) AS sum_20,
    CASE WHEN stddev_pop(log_ret) > 0 THEN skewness(log_ret) END AS skew_20 FROM l GROUP BY symbol
), sec AS (
  SELECT sector, (row_number() OVER (ORDER BY sector) - 1) / count(*) OVER () AS sector_code
  FROM (SELECT DISTINCT sector FROM securities WHERE sector IS NOT NULL)
)
SELECT f.symbol, mean_20, std_20, sum_20, skew_20, sec.sector_code
FROM f LEFT JOIN securities s ON s.symbol = f.symbol LEFT JOIN sec ON sec.sector = s.sector WHERE n = 20
