-- uses: orders_transformed
SELECT DISTINCT order_status FROM orders_transformed
