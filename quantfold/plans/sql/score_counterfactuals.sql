-- Smallest upward step (in training deviations) lowering a fixed linear score by more than 0.05.
WITH p AS (
  SELECT *, CAST(loan_status = 'Charged Off' AS INT) AS label, TRY_CAST(regexp_extract(term, '(\d+)', 1) AS INT) AS term_months,
    TRY_CAST(regexp_replace(trim(int_rate), '%$', '') AS DOUBLE) AS int_rate_pct,
    TRY_CAST(regexp_replace(trim(revol_util), '%$', '') AS DOUBLE) AS revol_util_pct
  FROM loans WHERE loan_status IN ('Fully Paid', 'Charged Off')
), tr AS (SELECT * FROM p WHERE issue_d < DATE '2019-01-01'), md AS (SELECT median(dti) AS dti, median(annual_inc) AS ai, median(int_rate_pct) AS ir FROM tr),
f AS (SELECT loan_id, issue_d, coalesce(dti, (SELECT dti FROM md)) AS dti, coalesce(annual_inc, (SELECT ai FROM md)) AS ai,
             coalesce(int_rate_pct, (SELECT ir FROM md)) AS ir FROM p),
sd AS (SELECT stddev_pop(dti) AS dti, stddev_pop(ai) AS ai, stddev_pop(ir) AS ir FROM f WHERE issue_d < DATE '2019-01-01'),
k AS (SELECT unnest([0.5, 1.0, 1.5, 2.0]) AS k),
c AS (
  SELECT loan_id, feat, k.k, 1 / (1 + exp(-(0.08 * dti - 0.00002 * ai + 0.1 * ir - 2))) AS s0,
    1 / (1 + exp(-(0.08 * (dti + CASE WHEN feat = 'dti' THEN k.k * (SELECT dti FROM sd) ELSE 0 END)
                 - 0.00002 * (ai + CASE WHEN feat = 'annual_inc' THEN k.k * (SELECT ai FROM sd) ELSE 0 END)
                 + 0.1 * (ir + CASE WHEN feat = 'int_rate_pct' THEN k.k * (SELECT ir FROM sd) ELSE 0 END) - 2))) AS sk
  FROM f, (SELECT unnest(['dti', 'annual_inc', 'int_rate_pct']) AS feat), k
)
SELECT loan_id, feat AS feature, min(CASE WHEN sk < s0 - 0.05 THEN k END) AS step,
  arg_min(CASE WHEN sk < s0 - 0.05 THEN sk END, CASE WHEN sk < s0 - 0.05 THEN k END) AS new_score
FROM c GROUP BY loan_id, feat
