-- uses: upload_records
SELECT snapshot, @field(order_id), @field(customer_id), @field(order_status), @field(order_purchase_timestamp),
       @field(order_approved_at), @field(order_delivered_carrier_date), @field(order_delivered_customer_date),
       @field(order_estimated_delivery_date)
FROM upload_records WHERE table_name = 'orders'
