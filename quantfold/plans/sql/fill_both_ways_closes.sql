-- Unlimited forward fill, then backward fill of leading gaps, on the full calendar.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), cal AS (SELECT DISTINCT trade_date FROM c),
syms AS (SELECT DISTINCT symbol FROM c WHERE close IS NOT NULL),
panel AS (
  SELECT s.symbol, cal.trade_date, c.close FROM syms s CROSS JOIN cal
  LEFT JOIN c ON c.symbol = s.symbol AND c.trade_date = cal.trade_date
)
SELECT symbol, trade_date,
  coalesce(last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS close_filled
FROM panel
