-- uses: refresh_published_orders
SELECT customer_city, count(*) AS order_count, round(sum(total_value), 2) AS total_revenue
FROM refresh_published_orders WHERE isfinite(total_value) GROUP BY ALL
