SELECT problem, key_id, count(*) AS n_rows
FROM (
    SELECT 'item_without_order' AS problem, order_id AS key_id
    FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_without_items', order_id FROM shop_orders ANTI JOIN shop_order_items USING (order_id)
    UNION ALL
    SELECT 'order_without_customer', customer_id FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'customer_without_orders', customer_id FROM shop_customers ANTI JOIN shop_orders USING (customer_id))
WHERE key_id IS NOT NULL
GROUP BY ALL
