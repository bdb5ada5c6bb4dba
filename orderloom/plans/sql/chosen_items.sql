-- The preferred raw copy of every complete order line.
SELECT * FROM shop_order_items
WHERE order_id IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY price, freight_value NULLS LAST, product_id NULLS LAST, seller_id NULLS LAST,
             shipping_limit_date NULLS LAST) = 1
