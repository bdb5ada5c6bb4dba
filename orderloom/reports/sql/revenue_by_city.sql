-- uses: orders_transformed
SELECT customer_city, count(*) AS order_count, round(sum(total_value), 2) AS total_revenue
FROM orders_transformed GROUP BY ALL
