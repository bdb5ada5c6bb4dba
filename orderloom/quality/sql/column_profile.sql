WITH cell AS (
    SELECT 'customers' AS table_name, * FROM shop_customers UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'orders', * FROM shop_orders UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'order_items', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_order_items) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count, count(DISTINCT text) AS distinct_count,
       max(length(text))::INT AS max_length
FROM cell GROUP BY ALL
