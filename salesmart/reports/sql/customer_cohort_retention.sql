-- Distinct customers per cohort and later month.
WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM staged_lines
    WHERE order_date IS NOT NULL AND customer_id <> 'NULL'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT
    cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    coalesce(sum(sales), 0) AS sales
FROM lines
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
