-- uses: logged_run_metrics
WITH run AS (
    SELECT *, row_number() OVER runs AS place, lead(finished_at) OVER runs AS next_finished_at,
           row_number() OVER (PARTITION BY job_name, status ORDER BY finished_at, correlation_id) AS place_in_status
    FROM logged_run_metrics WHERE job_name IS NOT NULL AND status IN ('success', 'failed')
    WINDOW runs AS (PARTITION BY job_name ORDER BY finished_at, correlation_id)
)
SELECT first(correlation_id ORDER BY place) AS first_run_id, job_name, min(finished_at) AS started_at,
       first(error ORDER BY place) AS first_error, count(*) AS n_failures,
       last(next_finished_at ORDER BY place) AS recovered_at, epoch_ms(recovered_at) - epoch_ms(started_at) AS outage_ms
FROM run WHERE status = 'failed' GROUP BY job_name, place - place_in_status
