-- A full rebuild from the updated orders.
-- uses: upsert_orders, clean_order_items, clean_customers
SELECT order_id, customer_id, customer_city, customer_state, order_status, order_purchase_timestamp,
       price, freight_value, total_value
FROM clean_order_items JOIN upsert_orders USING (order_id) JOIN clean_customers USING (customer_id)
WHERE order_status = 'delivered'
