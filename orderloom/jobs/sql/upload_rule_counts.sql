-- uses: scan_upload_customers, scan_upload_orders, scan_upload_items, validate_uploads, upload_outputs
-- uses: backfill_uploads
WITH judged_customers AS (
    SELECT snapshot, row_number() OVER (PARTITION BY snapshot, customer_id) > 1 AS is_copy
    FROM scan_upload_customers
), judged_orders AS (
    SELECT *, order_id IS NOT NULL AND customer_id IS NOT NULL AS is_complete,
           row_number() OVER (PARTITION BY snapshot, order_id
                              ORDER BY customer_id NULLS LAST, order_status NULLS LAST) > 1 AS is_copy
    FROM scan_upload_orders
), judged_items AS (
    SELECT *, order_id IS NOT NULL AND price IS NOT NULL AS is_complete,
           row_number() OVER (PARTITION BY snapshot, order_id, @whole(order_item_id)
                              ORDER BY price NULLS LAST, freight_value NULLS LAST) > 1 AS is_copy
    FROM scan_upload_items
), findings(snapshot, table_name, rule, column_name) AS (
    SELECT snapshot, 'customers', unnest(['input', 'validated']), '' FROM judged_customers
    UNION ALL SELECT snapshot, 'customers', 'duplicate', '' FROM judged_customers WHERE is_copy
    UNION ALL SELECT snapshot, 'orders', 'input', '' FROM judged_orders
    UNION ALL SELECT snapshot, 'orders', 'null', 'order_id' FROM judged_orders WHERE order_id IS NULL
    UNION ALL SELECT snapshot, 'orders', 'null', 'customer_id' FROM judged_orders WHERE customer_id IS NULL
    UNION ALL SELECT snapshot, 'orders', 'validated', '' FROM judged_orders WHERE is_complete
    UNION ALL SELECT snapshot, 'orders', 'duplicate', '' FROM judged_orders WHERE is_complete AND is_copy
    UNION ALL SELECT snapshot, 'orders', 'delivered', '' FROM judged_orders
              WHERE is_complete AND NOT is_copy AND order_status = 'delivered'
    UNION ALL SELECT snapshot, 'order_items', 'input', '' FROM judged_items
    UNION ALL SELECT snapshot, 'order_items', 'null', 'order_id' FROM judged_items WHERE order_id IS NULL
    UNION ALL SELECT snapshot, 'order_items', 'null', 'price' FROM judged_items WHERE price IS NULL
    UNION ALL SELECT snapshot, 'order_items', 'validated', '' FROM judged_items WHERE is_complete
    UNION ALL SELECT snapshot, 'order_items', 'duplicate', '' FROM judged_items WHERE is_complete AND is_copy
    UNION ALL SELECT snapshot, 'order_items', 'malformed', 'price' FROM judged_items
              WHERE is_complete AND NOT is_copy AND @amount(price) IS NULL
    UNION ALL SELECT snapshot, 'order_items', 'malformed', 'freight_value' FROM judged_items
              WHERE is_complete AND NOT is_copy AND @amount(freight_value) IS NULL
    UNION ALL SELECT run_timestamp, 'orders_transformed', 'joined', '' FROM upload_outputs
), rules(table_name, rule, column_name) AS (
    SELECT *, ''
    FROM unnest(['customers', 'orders', 'order_items']) AS inputs, unnest(['input', 'validated', 'duplicate']) AS steps
    UNION ALL VALUES ('orders', 'null', 'order_id'), ('orders', 'null', 'customer_id'), ('orders', 'delivered', ''),
        ('order_items', 'null', 'order_id'), ('order_items', 'null', 'price'), ('order_items', 'malformed', 'price'),
        ('order_items', 'malformed', 'freight_value'), ('orders_transformed', 'joined', '')
), counted AS (
    SELECT snapshot, table_name, rule, column_name, count(findings.rule) AS n_rows
    FROM (SELECT * FROM backfill_uploads, rules
          WHERE snapshot NOT IN (SELECT snapshot FROM validate_uploads WHERE missing_columns <> ''))
    LEFT JOIN findings USING (snapshot, table_name, rule, column_name)
    GROUP BY ALL
)
SELECT snapshot, status, error_kind, table_name, rule, column_name, n_rows
FROM backfill_uploads LEFT JOIN counted USING (snapshot)
