-- Prepared loans: label, parsed fields, ratio and flags.
WITH p AS (
  SELECT *, CAST(loan_status = 'Charged Off' AS INT) AS label, TRY_CAST(regexp_extract(term, '(\d+)', 1) AS INT) AS term_months,
    TRY_CAST(regexp_replace(trim(int_rate), '%$', '') AS DOUBLE) AS int_rate_pct,
    TRY_CAST(regexp_replace(trim(revol_util), '%$', '') AS DOUBLE) AS revol_util_pct
  FROM loans WHERE loan_status IN ('Fully Paid', 'Charged Off')
)
SELECT loan_id, label, term_months, int_rate_pct, revol_util_pct,
  CASE WHEN trim(emp_length) = '< 1 year' THEN 0
       WHEN regexp_matches(trim(emp_length), '^\d+\+? years?$') THEN TRY_CAST(regexp_extract(trim(emp_length), '^(\d+)', 1) AS INT) END AS emp_years,
  CASE WHEN term_months <> 0 THEN loan_amnt / term_months END AS amount_per_month,
  applicant_age < 30 AS young, term_months > 24 AS long_term
FROM p
