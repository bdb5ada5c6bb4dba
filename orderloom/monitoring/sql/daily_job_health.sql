-- uses: logged_run_metrics
SELECT job_name, finished_at::DATE AS run_date, count(*) AS n_runs, count(*) FILTER (status = 'failed') AS n_failed,
       (sum(input_row_count) FILTER (status = 'success'))::BIGINT AS input_rows,
       (sum(output_row_count) FILTER (status = 'success'))::BIGINT AS output_rows,
       100 * (input_rows - output_rows) / nullif(input_rows, 0) AS drop_percentage,
       median(duration_seconds) FILTER (status = 'success') AS median_seconds,
       max(duration_seconds) FILTER (status = 'success') AS max_seconds
FROM logged_run_metrics GROUP BY job_name, run_date
