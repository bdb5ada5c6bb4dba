-- uses: finite_lines
WITH purchase AS (
    SELECT customer_unique_id, order_id, bought_at, sum(total_value) AS revenue,
           bought_at::DATE - lag(bought_at::DATE) OVER (PARTITION BY customer_unique_id ORDER BY bought_at) AS gap
    FROM finite_lines WHERE bought_at IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id, order_id, bought_at
)
SELECT customer_unique_id, count(*) AS n_orders, round(sum(revenue), 2) AS total_revenue,
       min(bought_at) AS first_purchase, max(bought_at) AS last_purchase,
       ((SELECT max(bought_at) FROM purchase)::DATE - max(bought_at)::DATE)::INT AS recency_days,
       max(gap)::INT AS longest_gap_days
FROM purchase GROUP BY customer_unique_id
