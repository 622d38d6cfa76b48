-- The latest figure of each macro series that was published by each trading day.
SELECT d.trade_date, o.series_id, o.obs_date, o.vintage, o.value, o.name, o.category
FROM (SELECT DISTINCT trade_date FROM price_bars) d
JOIN macro_obs o ON o.vintage <= d.trade_date AND o.value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.trade_date, o.series_id ORDER BY o.obs_date DESC, o.vintage DESC) = 1
