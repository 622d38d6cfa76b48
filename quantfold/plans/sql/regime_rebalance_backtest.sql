-- Regime-driven equity/bond/cash mix with threshold rebalancing and costs.
WITH latest AS (
  SELECT * FROM price_bars WHERE symbol = 'MKTX'
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), v AS (
  SELECT *, CASE WHEN count(log_ret) OVER f = 5 THEN stddev_samp(log_ret) OVER f * sqrt(252) END AS vol
  FROM r WINDOW f AS (ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), lab AS (
  SELECT trade_date, ret, CAST(CASE WHEN vol > 0.25 THEN 0 ELSE 1 END AS INT) AS regime FROM v WHERE vol IS NOT NULL
), chg AS (
  SELECT *, CASE WHEN lag(regime) OVER (ORDER BY trade_date) = regime THEN 0 ELSE 1 END AS c FROM lab
), runs AS (
  SELECT *, sum(c) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM chg
), ep AS (
  SELECT run, min(trade_date) AS start_date, max(trade_date) AS end_date, any_value(regime) AS regime, count(*) AS length
  FROM runs GROUP BY run
), t AS (
  SELECT l.*, CASE WHEN regime = 0 THEN 0.10 ELSE 0.80 END AS te, CASE WHEN regime = 0 THEN 0.70 ELSE 0.15 END AS tb,
         CASE WHEN regime = 0 THEN 0.20 ELSE 0.05 END AS tc, row_number() OVER (ORDER BY trade_date) AS rn FROM lab l
), f AS (
  SELECT *, rn = 1 OR abs(te - lag(te) OVER o) + abs(tb - lag(tb) OVER o) + abs(tc - lag(tc) OVER o) > 0.05 AS reb
  FROM t WINDOW o AS (ORDER BY trade_date)
), h AS (
  SELECT *, last_value(CASE WHEN reb THEN te END IGNORE NULLS) OVER c AS we,
            last_value(CASE WHEN reb THEN tb END IGNORE NULLS) OVER c AS wb,
            last_value(CASE WHEN reb THEN tc END IGNORE NULLS) OVER c AS wc
  FROM f WINDOW c AS (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), k AS (
  SELECT *, CASE WHEN rn = 1 THEN 0 ELSE abs(we - lag(we) OVER o) + abs(wb - lag(wb) OVER o) + abs(wc - lag(wc) OVER o) END AS turnover,
    CASE WHEN rn = 1 THEN (wb + wc) * 0.04 / 252
         ELSE lag(we) OVER o * ret + (lag(wb) OVER o + lag(wc) OVER o) * 0.04 / 252 END AS gross
  FROM h WINDOW o AS (ORDER BY trade_date)
)
SELECT trade_date, regime, we AS w_equity, wb AS w_bond, wc AS w_cash, turnover, gross - turnover * 0.001 AS ret,
  100 * exp(sum(ln(1 + gross - turnover * 0.001)) OVER (ORDER BY trade_date)) AS equity_value
FROM k
