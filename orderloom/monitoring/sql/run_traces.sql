-- uses: parse_job_logs, logged_run_metrics
WITH line AS (
    SELECT *, epoch_ms(logged_at) - epoch_ms(lag(logged_at) OVER run) AS silence,
           lead(event_id) OVER run IS NULL AS is_last
    FROM parse_job_logs WHERE is_structured
    WINDOW run AS (PARTITION BY correlation_id ORDER BY logged_at, event_id)
)
SELECT correlation_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS n_lines,
       count(*) FILTER (log_level = 'WARNING') AS n_warnings, count(*) FILTER (log_level = 'ERROR') AS n_errors,
       max(silence) AS longest_silence_ms, max(message) FILTER (is_last) AS last_message,
       if(finished_at IS NULL, 'unfinished', status) AS outcome
FROM line LEFT JOIN logged_run_metrics USING (correlation_id)
GROUP BY ALL
