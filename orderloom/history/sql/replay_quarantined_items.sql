-- uses: stream_orders_transformed, quarantine_order_items, clean_orders, clean_customers
WITH corrected AS (
    SELECT new_order_id AS order_id, order_item_id, new_price, new_freight_value
    FROM item_corrections fix SEMI JOIN quarantine_order_items held ON
        (fix.order_id, fix.order_item_id, fix.product_id, fix.seller_id, fix.shipping_limit_date, fix.price,
         fix.freight_value) IS NOT DISTINCT FROM
        (held.order_id, held.order_item_id, held.product_id, held.seller_id, held.shipping_limit_date, held.price,
         held.freight_value)
    QUALIFY correction_id = max(correction_id) OVER (
        PARTITION BY fix.order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value)
), item AS (
    SELECT order_id, order_item_id, @amount(new_price) AS price, @amount(new_freight_value) AS freight_value
    FROM corrected WHERE order_id IS NOT NULL AND new_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id ORDER BY new_price, new_freight_value NULLS LAST) = 1
)
SELECT *, false AS is_replayed FROM stream_orders_transformed
UNION ALL
SELECT order_id, order_item_id, customer_id, customer_city, customer_state, order_status, order_purchase_timestamp,
       price, freight_value, @cents(price + freight_value), true
FROM item JOIN clean_orders USING (order_id) JOIN clean_customers USING (customer_id)
WHERE is_delivered AND NOT isnan(price) AND NOT isnan(freight_value) AND NOT EXISTS (
    SELECT 1 FROM stream_orders_transformed taken
    WHERE taken.order_id = item.order_id AND taken.order_item_id IS NOT DISTINCT FROM item.order_item_id)
