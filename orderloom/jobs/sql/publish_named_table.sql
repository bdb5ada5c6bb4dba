-- uses: migrate_run_folders
SELECT snapshot AS after_snapshot, run_timestamp, row_count, n_orders, total_revenue
FROM (SELECT DISTINCT snapshot FROM upload_files) JOIN migrate_run_folders ON run_timestamp <= snapshot
