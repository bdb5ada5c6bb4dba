-- uses: upload_records
WITH judged AS (
    SELECT file_id, CASE table_name WHEN 'orders' THEN order_id IS NULL OR customer_id IS NULL
                                    WHEN 'order_items' THEN order_id IS NULL OR price IS NULL ELSE false END AS rejected
    FROM (SELECT file_id, table_name, @field(order_id), @field(customer_id), @field(price) FROM upload_records)
)
SELECT snapshot, table_name, count(*) FILTER (NOT rejected) AS loaded_rows, count(*) FILTER (rejected) AS rejected_rows
FROM upload_files LEFT JOIN judged USING (file_id) GROUP BY ALL
