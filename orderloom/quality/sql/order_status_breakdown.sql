-- uses: clean_orders
SELECT order_status, count(*) AS n_orders, count(*) / (SELECT count(*) FROM clean_orders) AS order_share,
       is_delivered AS is_kept,
       NOT is_delivered AND coalesce(lower(trim(order_status, ' ')) = 'delivered', false) AS is_near_miss
FROM clean_orders GROUP BY order_status, is_delivered
