-- uses: chosen_items
SELECT *, @cents(price + freight_value) AS total_value
FROM (SELECT order_id, order_item_id, product_id, seller_id, @time(shipping_limit_date) AS shipping_limit_date,
             @amount(price) AS price, @amount(freight_value) AS freight_value
      FROM chosen_items)
WHERE NOT isnan(price) AND NOT isnan(freight_value)
