-- The lines whose freight is estimated rather than learned from, with their own freight where it is known.
-- uses: chosen_items, clean_orders
SELECT order_id, order_item_id, if(isfinite(freight) AND freight >= 0, freight, NULL) AS freight_value
FROM (SELECT order_id, order_item_id, @amount(price) AS cost, @amount(freight_value) AS freight FROM chosen_items)
JOIN clean_orders USING (order_id)
SEMI JOIN shop_customers USING (customer_id)
WHERE isfinite(cost) AND (freight_value IS NULL OR coalesce(order_purchase_timestamp >= '2024-07-01', true))
