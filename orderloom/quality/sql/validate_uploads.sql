-- uses: upload_records
WITH expected AS (
    SELECT snapshot, unnest(['customers', 'orders', 'order_items']) AS table_name,
           unnest([['customer_id', 'customer_city', 'customer_state'],
                   ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp'],
                   ['order_id', 'order_item_id', 'price', 'freight_value']]) AS required
    FROM (SELECT DISTINCT snapshot FROM upload_files)
)
SELECT snapshot, table_name, file_id IS NOT NULL AS file_present, coalesce(n_records, 0) AS row_count,
       coalesce(array_to_string(
           [name FOR name IN required IF names IS NULL OR NOT list_contains(names, name)], ','), '')
           AS missing_columns,
       missing_columns = '' AND row_count > 0 AS is_valid
FROM expected
LEFT JOIN (SELECT *, @fields(header) AS names FROM upload_files) USING (snapshot, table_name)
LEFT JOIN (SELECT file_id, count(*) AS n_records FROM upload_records GROUP BY ALL) USING (file_id)
