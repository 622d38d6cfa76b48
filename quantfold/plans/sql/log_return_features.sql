-- Log returns over 1, 5 and 21 rows and momentum over forward-filled closes.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), p AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p FROM c
)
SELECT symbol, trade_date,
  ln(close) - ln(lag(close, 1) OVER w) AS log_ret_1,
  ln(close) - ln(lag(close, 5) OVER w) AS log_ret_5,
  ln(close) - ln(lag(close, 21) OVER w) AS log_ret_21,
  p / lag(p, 5) OVER w - 1 AS mom_5,
  p / lag(p, 21) OVER w - 1 AS mom_21
FROM p WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
