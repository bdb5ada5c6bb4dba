-- uses: finite_lines
WITH calendar AS (
    SELECT unnest(generate_series(min(bought_at)::DATE, max(bought_at)::DATE, INTERVAL 1 DAY))::DATE AS purchase_date
    FROM finite_lines
), daily AS (
    SELECT purchase_date, count(DISTINCT order_id) AS n_orders, coalesce(round(sum(total_value), 2), 0) AS total_revenue
    FROM calendar LEFT JOIN finite_lines ON bought_at::DATE = purchase_date GROUP BY ALL
)
SELECT *, avg(total_revenue) OVER (ORDER BY purchase_date ROWS 6 PRECEDING) AS mean_revenue_7d,
       (SELECT count(DISTINCT customer_id) FROM finite_lines
        WHERE bought_at::DATE BETWEEN purchase_date - 27 AND purchase_date) AS active_customers_28d
FROM daily
