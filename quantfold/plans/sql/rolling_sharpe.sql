-- Sharpe ratio over each row's last 63 daily returns, at a 4% risk-free rate.
WITH c AS (
  SELECT symbol, trade_date, CASE WHEN isfinite(x) AND x > 0 THEN x END AS close
  FROM (SELECT symbol, trade_date, arg_max_null(close_price, ingested_at) AS x FROM price_bars GROUP BY ALL)
), r AS (
  SELECT symbol, trade_date, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret FROM c
)
SELECT symbol, trade_date,
       CASE WHEN count(*) OVER w = 63 AND min(ret) OVER w < max(ret) OVER w
            THEN (avg(ret) OVER w - 0.04 / 252) / stddev_samp(ret) OVER w * sqrt(252) END AS sharpe
FROM r WHERE ret IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 62 PRECEDING)
