WITH months AS (
  SELECT DISTINCT token_primary_account_identifier AS customer_id, date_trunc('month', CAST(business_date AS DATE)) AS month
  FROM receipt_lines
  WHERE token_primary_account_identifier IS NOT NULL
    AND regexp_matches(regexp_replace(actqtysold, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
),
cohorts AS (
  SELECT month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months
),
active AS (
  SELECT cohort_month, month, count(*) AS n_active FROM cohorts GROUP BY cohort_month, month
)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, CAST(datediff('month', a.cohort_month, a.month) AS INTEGER) AS months_later,
       a.n_active, f.n_active AS cohort_size, a.n_active / f.n_active AS retention
FROM active a JOIN active f ON f.cohort_month = a.cohort_month AND f.month = a.cohort_month
