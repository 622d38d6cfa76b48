-- Latest reported period per symbol and period type.
SELECT symbol, lower(period_type) AS period, fiscal_date_ending, revenue, net_income, eps
FROM fundamentals WHERE lower(period_type) IN ('annual', 'quarterly')
QUALIFY row_number() OVER (PARTITION BY symbol, lower(period_type) ORDER BY fiscal_date_ending DESC, revenue DESC NULLS LAST) = 1
