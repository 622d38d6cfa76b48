-- Fairness groups of each prepared loan.
WITH p AS (
  SELECT *, CAST(loan_status = 'Charged Off' AS INT) AS label, TRY_CAST(regexp_extract(term, '(\d+)', 1) AS INT) AS term_months,
    TRY_CAST(regexp_replace(trim(int_rate), '%$', '') AS DOUBLE) AS int_rate_pct,
    TRY_CAST(regexp_replace(trim(revol_util), '%$', '') AS DOUBLE) AS revol_util_pct
  FROM loans WHERE loan_status IN ('Fully Paid', 'Charged Off')
), m AS (SELECT median(annual_inc) AS med FROM p)
SELECT loan_id, 'age' AS attribute, CASE WHEN applicant_age < 30 THEN 'under_30' ELSE '30_plus' END AS grp FROM p
UNION ALL SELECT loan_id, 'sex', CASE WHEN applicant_sex IN ('A92', 'A95') THEN 'A92_A95' ELSE 'other' END FROM p
UNION ALL SELECT loan_id, 'income', CASE WHEN annual_inc IS NULL THEN 'unknown' WHEN annual_inc < (SELECT med FROM m) THEN 'below_median' ELSE 'at_or_above' END FROM p
UNION ALL SELECT loan_id, 'term', CASE WHEN coalesce(contains(term, '60'), false) THEN '60' ELSE '36' END FROM p
