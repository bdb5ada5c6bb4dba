-- uses: order_lines_wide
SELECT order_id, customer_id, customer_city, customer_state, order_status, order_purchase_timestamp,
       price, freight_value, total_value
FROM order_lines_wide
