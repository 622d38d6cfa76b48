-- Training-median imputation and sorted-order category codes (unseen -1).
WITH p AS (
  SELECT *, CAST(loan_status = 'Charged Off' AS INT) AS label, TRY_CAST(regexp_extract(term, '(\d+)', 1) AS INT) AS term_months,
    TRY_CAST(regexp_replace(trim(int_rate), '%$', '') AS DOUBLE) AS int_rate_pct,
    TRY_CAST(regexp_replace(trim(revol_util), '%$', '') AS DOUBLE) AS revol_util_pct
  FROM loans WHERE loan_status IN ('Fully Paid', 'Charged Off')
), tr AS (SELECT * FROM p WHERE issue_d < DATE '2019-01-01'), md AS (SELECT median(annual_inc) AS ai, median(dti) AS dti FROM tr),
mo AS (SELECT (SELECT purpose FROM tr WHERE purpose IS NOT NULL GROUP BY purpose ORDER BY count(*) DESC, purpose LIMIT 1) AS purpose,
              (SELECT emp_length FROM tr WHERE emp_length IS NOT NULL GROUP BY emp_length ORDER BY count(*) DESC, emp_length LIMIT 1) AS emp_length),
f AS (SELECT loan_id, coalesce(annual_inc, (SELECT ai FROM md)) AS annual_inc, coalesce(dti, (SELECT dti FROM md)) AS dti,
             coalesce(purpose, (SELECT purpose FROM mo)) AS purpose, coalesce(emp_length, (SELECT emp_length FROM mo)) AS emp_length FROM p),
dp AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INT) AS code FROM (SELECT DISTINCT coalesce(purpose, (SELECT purpose FROM mo)) AS v FROM tr)),
de AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INT) AS code FROM (SELECT DISTINCT coalesce(emp_length, (SELECT emp_length FROM mo)) AS v FROM tr))
SELECT loan_id, annual_inc, dti, coalesce(dp.code, -1) AS purpose_code, coalesce(de.code, -1) AS emp_length_code
FROM f LEFT JOIN dp ON dp.v = f.purpose LEFT JOIN de ON de.v = f.emp_length
