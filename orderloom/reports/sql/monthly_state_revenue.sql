-- uses: finite_lines
WITH monthly AS (
    SELECT customer_state, date_trunc('month', bought_at)::DATE AS purchase_month,
           count(DISTINCT order_id) AS n_orders, round(sum(total_value), 2) AS total_revenue
    FROM finite_lines WHERE bought_at IS NOT NULL GROUP BY ALL
)
SELECT now.*,
       round(sum(now.total_revenue) OVER (
           PARTITION BY now.customer_state, year(now.purchase_month) ORDER BY now.purchase_month), 2) AS year_to_date,
       now.total_revenue / nullif(last_month.total_revenue, 0) AS month_ratio,
       now.total_revenue / nullif(last_year.total_revenue, 0) AS year_ratio
FROM monthly now
LEFT JOIN monthly last_month ON last_month.customer_state = now.customer_state
    AND last_month.purchase_month = now.purchase_month - INTERVAL 1 MONTH
LEFT JOIN monthly last_year ON last_year.customer_state = now.customer_state
    AND last_year.purchase_month = now.purchase_month - INTERVAL 12 MONTH
