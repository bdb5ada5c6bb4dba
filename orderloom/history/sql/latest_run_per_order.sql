-- uses: upload_outputs
SELECT * FROM upload_outputs QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY order_id)
