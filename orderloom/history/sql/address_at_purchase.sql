-- uses: upload_outputs, customer_address_history
WITH line AS (
    SELECT * EXCLUDE (run_timestamp), CASE WHEN order_purchase_timestamp IS NOT NULL THEN (
        SELECT coalesce(max(version_number), 1) FROM customer_address_history address
        WHERE address.customer_id = upload_outputs.customer_id
          AND valid_from <= strftime(order_purchase_timestamp, '%Y%m%d_%H%M%S')) END AS version_number
    FROM upload_outputs WHERE run_timestamp = (SELECT max(run_timestamp) FROM upload_outputs)
)
SELECT line.*, address.customer_city AS city_at_purchase, address.customer_state AS state_at_purchase
FROM line LEFT JOIN customer_address_history address USING (customer_id, version_number)
