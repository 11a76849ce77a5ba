WITH counted AS (
    SELECT *, min(sales_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM {{exact_ledger}}
    WHERE customer_unique_id IS NOT NULL AND sales_month IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM counted GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sales_month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_unique_id) AS active_customers,
       100 * active_customers / cohort_size AS retention_percent,
       sum(paid)::DOUBLE AS total_sales
FROM counted JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
