-- Latest vintage per series and date, revision count and recency rank.
WITH v AS (SELECT series_id, obs_date, CAST(count(DISTINCT vintage) - 1 AS INT) AS n_revisions FROM macro_obs GROUP BY ALL),
l AS (SELECT * FROM macro_obs QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY vintage DESC) = 1),
j AS (SELECT l.series_id, l.obs_date, value, name, category, vintage, n_revisions FROM l JOIN v USING (series_id, obs_date))
SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) AS INT) AS recent_rank,
  row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) <= 50 AS recent FROM j
