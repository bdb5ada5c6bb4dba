-- uses: clean_order_items
SELECT *, if(price > 5 * median_price, 'high', 'low') AS direction
FROM (SELECT order_id, order_item_id, product_id, price,
             median(price) OVER (PARTITION BY product_id) AS median_price,
             count(*) OVER (PARTITION BY product_id) AS n_lines
      FROM clean_order_items WHERE product_id IS NOT NULL AND isfinite(price))
WHERE n_lines >= 10 AND median_price > 0 AND (price > 5 * median_price OR price < median_price / 5)
