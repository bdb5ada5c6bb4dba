-- uses: finite_lines
WITH line AS (
    SELECT *, date_trunc('month', min(bought_at) OVER (PARTITION BY customer_unique_id))::DATE AS cohort_month
    FROM finite_lines WHERE bought_at IS NOT NULL AND customer_unique_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, bought_at)::INT AS months_since, cohort_size,
       count(DISTINCT customer_unique_id) AS active_buyers, active_buyers / cohort_size AS retention,
       round(sum(total_value), 2) AS total_revenue
FROM line JOIN (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM line GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
