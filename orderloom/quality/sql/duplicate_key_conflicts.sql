WITH copy AS (
    SELECT 'customers' AS table_name, customer_id AS key_id, NULL::BIGINT AS order_item_id,
           ['customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state'] AS names,
           [customer_unique_id, customer_zip_code_prefix, customer_city, customer_state] AS texts
    FROM shop_customers
    UNION ALL
    SELECT 'orders', order_id, NULL,
           ['customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
            'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date'],
           [customer_id, order_status, order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date]
    FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    UNION ALL
    SELECT 'order_items', order_id, order_item_id,
           ['product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value'],
           [product_id, seller_id, shipping_limit_date, price, freight_value]
    FROM shop_order_items WHERE order_id IS NOT NULL AND price IS NOT NULL
), grouped AS (
    SELECT table_name, key_id, order_item_id, names, count(*) AS n_copies, list(DISTINCT texts) AS versions
    FROM copy GROUP BY ALL
)
SELECT table_name, key_id, order_item_id, n_copies, len(versions) AS n_versions,
       array_to_string([names[i] FOR i IN range(1, len(names) + 1)
                        IF len([v FOR v IN versions IF v[i] IS DISTINCT FROM versions[1][i]]) > 0], ',')
           AS differing_columns
FROM grouped WHERE len(versions) > 1
