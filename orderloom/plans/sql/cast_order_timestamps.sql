SELECT order_id,
       @time(order_purchase_timestamp) AS order_purchase_timestamp,
       @time(order_approved_at) AS order_approved_at,
       @time(order_delivered_carrier_date) AS order_delivered_carrier_date,
       @time(order_delivered_customer_date) AS order_delivered_customer_date,
       @time(order_estimated_delivery_date) AS order_estimated_delivery_date
FROM shop_orders
