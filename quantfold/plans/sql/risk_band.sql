-- Stand-in interest-rate score and its risk band.
WITH p AS (
  SELECT *, CAST(loan_status = 'Charged Off' AS INT) AS label, TRY_CAST(regexp_extract(term, '(\d+)', 1) AS INT) AS term_months,
    TRY_CAST(regexp_replace(trim(int_rate), '%$', '') AS DOUBLE) AS int_rate_pct,
    TRY_CAST(regexp_replace(trim(revol_util), '%$', '') AS DOUBLE) AS revol_util_pct
  FROM loans WHERE loan_status IN ('Fully Paid', 'Charged Off')
), s AS (SELECT loan_id, 1 / (1 + exp(-(int_rate_pct - 15) / 4)) AS score FROM p)
SELECT loan_id, score, CASE WHEN score IS NULL THEN NULL WHEN score >= 0.5 THEN 'high' WHEN score >= 0.3 THEN 'medium' ELSE 'low' END AS band FROM s
