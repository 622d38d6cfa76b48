-- Worth and cost of every portfolio on each trading day, at the latest close so far.
WITH c AS (
  SELECT symbol, trade_date, x AS close
  FROM (SELECT symbol, trade_date, arg_max_null(close_price, ingested_at) AS x FROM price_bars GROUP BY ALL)
  WHERE isfinite(x) AND x > 0
), held AS (
  SELECT p.*, s.symbol, s.currency AS traded_in
  FROM positions p JOIN securities s ON s.symbol = upper(trim(p.ticker))
  WHERE p.quantity > 0 AND p.pru IS NOT NULL
), d AS (
  SELECT h.*, cal.trade_date
  FROM held h JOIN (SELECT DISTINCT trade_date FROM price_bars) cal ON cal.trade_date >= h.purchase_date
)
SELECT portfolio_id, traded_in AS currency, d.trade_date, sum(quantity * close) AS value, sum(quantity * pru) AS cost,
       sum(quantity * close) - sum(quantity * pru) AS gain, count(*) AS n_positions
FROM d ASOF JOIN c ON d.symbol = c.symbol AND d.trade_date >= c.trade_date
GROUP BY ALL
