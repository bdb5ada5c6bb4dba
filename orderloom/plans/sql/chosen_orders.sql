-- The preferred raw copy of every complete order.
SELECT * FROM shop_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY customer_id, order_status NULLS LAST, order_purchase_timestamp NULLS LAST, order_approved_at NULLS LAST,
             order_delivered_carrier_date NULLS LAST, order_delivered_customer_date NULLS LAST,
             order_estimated_delivery_date NULLS LAST) = 1
