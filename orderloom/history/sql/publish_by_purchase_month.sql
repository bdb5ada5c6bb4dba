-- uses: orders_transformed
SELECT coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'unknown') AS purchase_month,
       count(*) AS row_count, count(DISTINCT order_id) AS n_orders,
       coalesce(round(sum(total_value) FILTER (isfinite(total_value)), 2), 0) AS total_revenue,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM orders_transformed GROUP BY ALL
