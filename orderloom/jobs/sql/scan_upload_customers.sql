-- uses: upload_records
SELECT snapshot, @field(customer_id), @field(customer_unique_id), @field(customer_zip_code_prefix),
       @field(customer_city), @field(customer_state)
FROM upload_records WHERE table_name = 'customers'
