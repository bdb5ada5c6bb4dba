-- uses: chosen_customers, chosen_orders, chosen_items, orders_transformed
WITH complete_orders AS (SELECT * FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
     complete_items AS (SELECT * FROM shop_order_items WHERE order_id IS NOT NULL AND price IS NOT NULL)
SELECT 'customers' AS table_name, 'input' AS rule, '' AS column_name, count(*) AS n_rows FROM shop_customers
UNION ALL SELECT 'orders', 'input', '', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', 'input', '', count(*) FROM shop_order_items
UNION ALL SELECT 'orders', 'null', 'order_id', count(*) FROM shop_orders WHERE order_id IS NULL
UNION ALL SELECT 'orders', 'null', 'customer_id', count(*) FROM shop_orders WHERE customer_id IS NULL
UNION ALL SELECT 'order_items', 'null', 'order_id', count(*) FROM shop_order_items WHERE order_id IS NULL
UNION ALL SELECT 'order_items', 'null', 'price', count(*) FROM shop_order_items WHERE price IS NULL
UNION ALL SELECT 'customers', 'validated', '', count(*) FROM shop_customers
UNION ALL SELECT 'orders', 'validated', '', count(*) FROM complete_orders
UNION ALL SELECT 'order_items', 'validated', '', count(*) FROM complete_items
UNION ALL SELECT 'customers', 'duplicate', '', count(*) - (SELECT count(*) FROM chosen_customers) FROM shop_customers
UNION ALL SELECT 'orders', 'duplicate', '', count(*) - (SELECT count(*) FROM chosen_orders) FROM complete_orders
UNION ALL SELECT 'order_items', 'duplicate', '', count(*) - (SELECT count(*) FROM chosen_items) FROM complete_items
UNION ALL SELECT 'order_items', 'malformed', 'price', count(*) FROM chosen_items WHERE @amount(price) IS NULL
UNION ALL SELECT 'order_items', 'malformed', 'freight_value', count(*) FROM chosen_items
          WHERE @amount(freight_value) IS NULL
UNION ALL SELECT 'orders', 'delivered', '', count(*) FROM chosen_orders WHERE order_status = 'delivered'
UNION ALL SELECT 'orders_transformed', 'joined', '', count(*) FROM orders_transformed
