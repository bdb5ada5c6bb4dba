-- uses: clean_order_items, clean_orders, clean_customers
SELECT * EXCLUDE (is_delivered)
FROM clean_order_items JOIN clean_orders USING (order_id) JOIN clean_customers USING (customer_id)
WHERE is_delivered
