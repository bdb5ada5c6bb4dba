-- uses: upload_outputs, scan_upload_customers
SELECT line.* REPLACE (remaining AS customer_id, if(remaining IS NULL, NULL, customer_city) AS customer_city)
FROM upload_outputs line
LEFT JOIN (SELECT DISTINCT customer_id AS remaining FROM scan_upload_customers
           WHERE snapshot = (SELECT max(run_timestamp) FROM upload_outputs)) ON remaining = line.customer_id
