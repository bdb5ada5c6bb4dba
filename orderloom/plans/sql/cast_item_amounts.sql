SELECT * EXCLUDE (total), @cents(total) AS total_value
FROM (
    SELECT *, coalesce(price, 0) + coalesce(freight_value, 0) AS total
    FROM (SELECT order_id, order_item_id, @amount(price) AS price, @amount(freight_value) AS freight_value
          FROM shop_order_items))
