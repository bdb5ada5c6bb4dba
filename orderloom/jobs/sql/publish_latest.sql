-- uses: upload_outputs
SELECT snapshot, visible_snapshot, count(order_id) AS row_count, count(DISTINCT order_id) AS n_orders,
       round(sum(total_value), 2) AS total_revenue
FROM (SELECT DISTINCT snapshot,
             (SELECT max(run_timestamp) FROM upload_outputs WHERE run_timestamp <= snapshot) AS visible_snapshot
      FROM upload_files)
LEFT JOIN upload_outputs ON run_timestamp = visible_snapshot
GROUP BY ALL
