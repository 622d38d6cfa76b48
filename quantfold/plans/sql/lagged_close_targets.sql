-- Three lagged closes and the next close.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), l AS (
  SELECT symbol, trade_date, lag(close, 1) OVER w AS lag_1, lag(close, 2) OVER w AS lag_2,
         lag(close, 3) OVER w AS lag_3, lead(close, 1) OVER w AS target
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT * FROM l WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND target IS NOT NULL
