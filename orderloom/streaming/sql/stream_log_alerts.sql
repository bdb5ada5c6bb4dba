-- uses: parse_job_logs
SELECT time_bucket(INTERVAL 15 MINUTE, logged_at) - to_minutes(minutes_back) AS window_start,
       count(*) AS n_lines, count(*) FILTER (log_level = 'ERROR') AS n_errors, count(DISTINCT correlation_id) AS n_runs,
       count(DISTINCT correlation_id) FILTER (log_level = 'ERROR') AS n_failing_runs
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM parse_job_logs WHERE is_structured)
GROUP BY ALL HAVING n_errors > 0
