-- Jobson-Korkie test of each symbol's daily Sharpe ratio against MKTX.
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT symbol, trade_date, CASE WHEN close_price > 0 THEN close_price END AS close FROM latest
), r AS (
  SELECT *, close / lag(close) OVER w - 1 AS ret, ln(close) - ln(lag(close) OVER w) AS log_ret
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), p AS (
  SELECT a.symbol, a.ret AS ra, b.ret AS rb FROM r a JOIN r b ON a.trade_date = b.trade_date
  WHERE b.symbol = 'MKTX' AND a.symbol <> 'MKTX' AND a.ret IS NOT NULL AND b.ret IS NOT NULL
), g AS (
  SELECT symbol, count(*) AS n, avg(ra) AS ma, avg(rb) AS mb, stddev_pop(ra) AS sa, stddev_pop(rb) AS sb,
         covar_samp(ra, rb) AS c FROM p GROUP BY symbol HAVING count(*) >= 3
), z AS (
  SELECT symbol, n, ma / sa - mb / sb AS delta,
    (ma / sa - mb / sb) / sqrt(greatest((2*sa*sa*sb*sb - 2*sa*sb*c + ma*ma*sb*sb/2 + mb*mb*sa*sa/2 - ma*mb*c*c/(sa*sb)) / (n*sa*sa*sb*sb), 1e-10)) AS z
  FROM g
), t AS (
  SELECT *, abs(z) AS a, exp(-abs(z) * abs(z) / 2) AS e FROM z
)
SELECT symbol, n, delta, z,
  2 * CASE WHEN a > 37 THEN 0
    WHEN a < 7.07106781186547 THEN e * ((((((3.52624965998911e-02 * a + 0.700383064443688) * a + 6.37396220353165) * a + 33.912866078383) * a + 112.079291497871) * a + 221.213596169931) * a + 220.206867912376)
      / (((((((8.83883476483184e-02 * a + 1.75566716318264) * a + 16.064177579207) * a + 86.7807322029461) * a + 296.564248779674) * a + 637.333633378831) * a + 793.826512519948) * a + 440.413735824752)
    ELSE e / (a + 1 / (a + 2 / (a + 3 / (a + 4 / (a + 0.65))))) / 2.506628274631 END AS p_value
FROM t
