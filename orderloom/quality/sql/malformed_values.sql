WITH cell AS (
    SELECT 'orders' AS table_name, *
    FROM (SELECT * EXCLUDE (order_id, customer_id, order_status) FROM shop_orders) UNPIVOT (text FOR column_name IN (*))
    UNION ALL
    SELECT 'order_items', *
    FROM (SELECT shipping_limit_date, price, freight_value FROM shop_order_items) UNPIVOT (text FOR column_name IN (*))
)
SELECT table_name, column_name, regexp_replace(text, '[0-9]', '9', 'g') AS shape,
       count(*) AS n_rows, count(DISTINCT text) AS n_distinct, min(text) AS example
FROM cell
WHERE if(column_name IN ('price', 'freight_value'), @amount(text) IS NULL, @time(text) IS NULL)
GROUP BY ALL
