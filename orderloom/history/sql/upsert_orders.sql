-- uses: clean_orders, usable_updates
SELECT * EXCLUDE (is_delivered), NULL::BIGINT AS update_id, NULL::TIMESTAMP AS changed_at
FROM clean_orders ANTI JOIN usable_updates USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_status, @time(order_purchase_timestamp), @time(order_approved_at),
       @time(order_delivered_carrier_date), @time(order_delivered_customer_date), @time(order_estimated_delivery_date),
       update_id, changed_at
FROM usable_updates QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
