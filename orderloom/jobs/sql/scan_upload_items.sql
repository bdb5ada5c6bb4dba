-- uses: upload_records
SELECT snapshot, @field(order_id), @field(order_item_id), @field(product_id), @field(seller_id),
       @field(shipping_limit_date), @field(price), @field(freight_value)
FROM upload_records WHERE table_name = 'order_items'
