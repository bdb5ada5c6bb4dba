-- Every raw item row with the first rule that drops it.
-- uses: clean_orders
SELECT item.* EXCLUDE (place), date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       CASE WHEN item.order_id IS NULL THEN 'null_order_id'
            WHEN price IS NULL THEN 'null_price'
            WHEN place > 1 THEN 'duplicate'
            WHEN coalesce(isnan(@amount(price)), true) THEN 'bad_price'
            WHEN coalesce(isnan(@amount(freight_value)), true) THEN 'bad_freight'
            WHEN clean_orders.order_id IS NULL THEN 'unknown_order'
            WHEN NOT is_delivered THEN 'not_delivered'
            WHEN customer_id IN (SELECT customer_id FROM shop_customers) THEN 'published'
            ELSE 'unknown_customer' END AS outcome
FROM (SELECT *, row_number() OVER (
                    PARTITION BY order_id, order_item_id, price IS NULL
                    ORDER BY price, freight_value NULLS LAST, product_id NULLS LAST, seller_id NULLS LAST,
                             shipping_limit_date NULLS LAST) AS place
      FROM shop_order_items) item
LEFT JOIN clean_orders ON item.order_id = clean_orders.order_id
