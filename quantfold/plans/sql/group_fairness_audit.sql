-- Per-group rates and AUC of the rate score, then disparate impact and equalised-odds gap.
WITH p AS (
  SELECT *, CAST(loan_status = 'Charged Off' AS INT) AS label, TRY_CAST(regexp_extract(term, '(\d+)', 1) AS INT) AS term_months,
    TRY_CAST(regexp_replace(trim(int_rate), '%$', '') AS DOUBLE) AS int_rate_pct,
    TRY_CAST(regexp_replace(trim(revol_util), '%$', '') AS DOUBLE) AS revol_util_pct
  FROM loans WHERE loan_status IN ('Fully Paid', 'Charged Off')
), tr AS (SELECT * FROM p WHERE issue_d < DATE '2019-01-01'), m AS (SELECT median(annual_inc) AS med FROM p),
s AS (SELECT *, 1 / (1 + exp(-(int_rate_pct - 15) / 4)) AS score FROM p),
g AS (
  SELECT loan_id, label, score, 'age' AS attribute, CASE WHEN applicant_age < 30 THEN 'under_30' ELSE '30_plus' END AS grp FROM s
  UNION ALL SELECT loan_id, label, score, 'sex', CASE WHEN applicant_sex IN ('A92', 'A95') THEN 'A92_A95' ELSE 'other' END FROM s
  UNION ALL SELECT loan_id, label, score, 'income', CASE WHEN annual_inc IS NULL THEN 'unknown' WHEN annual_inc < (SELECT med FROM m) THEN 'below_median' ELSE 'at_or_above' END FROM s
  UNION ALL SELECT loan_id, label, score, 'term', CASE WHEN coalesce(contains(term, '60'), false) THEN '60' ELSE '36' END FROM s
), gg AS (SELECT *, CAST(score >= 0.5 AS INT) AS pred FROM g WHERE score IS NOT NULL),
auc AS (
  SELECT a.attribute, a.grp, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) / (count(*)) AS auc
  FROM gg a JOIN gg b ON a.attribute = b.attribute AND a.grp = b.grp AND a.label = 1 AND b.label = 0 GROUP BY ALL
), r AS (
  SELECT attribute, grp, count(*) AS n, round(avg(label), 3) AS default_rate, round(avg(pred), 3) AS pred_rate,
    round(sum(label * pred) / sum(label), 3) AS tpr, round(sum((1 - label) * pred) / sum(1 - label), 3) AS fpr
  FROM gg GROUP BY ALL HAVING count(*) >= 5 AND sum(label) > 0 AND sum(1 - label) > 0
), j AS (SELECT r.*, round(auc.auc, 3) AS auc FROM r LEFT JOIN auc USING (attribute, grp)),
k AS (SELECT *, count(*) OVER (PARTITION BY attribute) AS k FROM j)
SELECT attribute, grp, n, default_rate, pred_rate, tpr, fpr, auc,
  CASE WHEN max(1 - pred_rate) OVER a > 0 THEN min(1 - pred_rate) OVER a / max(1 - pred_rate) OVER a END AS di,
  CASE WHEN max(1 - pred_rate) OVER a > 0 THEN min(1 - pred_rate) OVER a / max(1 - pred_rate) OVER a END >= 0.8 AS di_pass,
  greatest(max(tpr) OVER a - min(tpr) OVER a, max(fpr) OVER a - min(fpr) OVER a) AS eo_gap
FROM k WHERE k >= 2 WINDOW a AS (PARTITION BY attribute)
