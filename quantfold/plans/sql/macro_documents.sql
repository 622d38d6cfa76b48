-- One document per current macro observation with a value (text wording is free).
WITH l AS (SELECT * FROM macro_obs QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY vintage DESC) = 1)
SELECT 'macro_' || series_id || '_' || strftime(obs_date, '%Y-%m-%d') AS doc_id, series_id, obs_date, value, 'macro' AS collection
FROM l WHERE value IS NOT NULL
