-- The lines that the job publishes for each upload, with the upload's name as run_timestamp.
-- uses: scan_upload_customers, scan_upload_orders, scan_upload_items, validate_uploads
WITH account AS (
    SELECT * FROM scan_upload_customers
    QUALIFY row_number() OVER (
        PARTITION BY snapshot, customer_id ORDER BY customer_city NULLS LAST, customer_state NULLS LAST) = 1
), purchase AS (
    SELECT * FROM scan_upload_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot, order_id
        ORDER BY customer_id, order_status NULLS LAST, order_purchase_timestamp NULLS LAST) = 1
), item AS (
    SELECT snapshot, order_id, @amount(price) AS cost, @amount(freight_value) AS freight
    FROM scan_upload_items WHERE order_id IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot, order_id, @whole(order_item_id)
        ORDER BY price, freight_value NULLS LAST) = 1
)
SELECT order_id, customer_id, customer_city, upper(coalesce(customer_state, '')) AS customer_state, order_status,
       @time(order_purchase_timestamp) AS order_purchase_timestamp,
       cost AS price, freight AS freight_value, @cents(cost + freight) AS total_value, snapshot AS run_timestamp
FROM item JOIN purchase USING (snapshot, order_id) JOIN account USING (snapshot, customer_id)
WHERE order_status = 'delivered' AND NOT isnan(cost) AND NOT isnan(freight)
  AND snapshot NOT IN (SELECT snapshot FROM validate_uploads WHERE missing_columns <> '')
