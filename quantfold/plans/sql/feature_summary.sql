-- Count, mean, deviation, extremes and quantiles of each numeric loan column.
WITH u AS (
  UNPIVOT (SELECT loan_amnt, installment, annual_inc, dti, delinq_2yrs, inq_last_6mths, open_acc, pub_rec, revol_bal,
                  total_acc, mort_acc, pub_rec_bankruptcies, fico_range_low, fico_range_high, CAST(applicant_age AS DOUBLE) AS applicant_age FROM loans)
  ON COLUMNS(*) INTO NAME feature VALUE value
)
SELECT feature, count(value) AS count, round(avg(value), 4) AS mean, round(stddev_samp(value), 4) AS std, round(min(value), 4) AS min,
  round(quantile_cont(value, 0.01), 4) AS p01, round(quantile_cont(value, 0.25), 4) AS p25, round(quantile_cont(value, 0.5), 4) AS p50,
  round(quantile_cont(value, 0.75), 4) AS p75, round(quantile_cont(value, 0.99), 4) AS p99, round(max(value), 4) AS max
FROM u GROUP BY feature
