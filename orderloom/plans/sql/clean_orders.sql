-- uses: chosen_orders
SELECT order_id, customer_id, order_status,
       @time(order_purchase_timestamp) AS order_purchase_timestamp,
       @time(order_approved_at) AS order_approved_at,
       @time(order_delivered_carrier_date) AS order_delivered_carrier_date,
       @time(order_delivered_customer_date) AS order_delivered_customer_date,
       @time(order_estimated_delivery_date) AS order_estimated_delivery_date,
       coalesce(order_status = 'delivered', false) AS is_delivered
FROM chosen_orders
