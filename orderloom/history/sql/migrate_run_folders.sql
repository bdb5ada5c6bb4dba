-- uses: upload_outputs
SELECT run_timestamp, count(*) AS row_count, count(DISTINCT order_id) AS n_orders,
       coalesce(round(sum(total_value) FILTER (isfinite(total_value)), 2), 0) AS total_revenue,
       count(*) - lag(count(*)) OVER (ORDER BY run_timestamp) AS row_change
FROM upload_outputs GROUP BY run_timestamp
