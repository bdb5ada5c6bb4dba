-- uses: logged_run_metrics
SELECT *, coalesce(round(drop_percentage - baseline, 3) > 3, false) AS is_alert
FROM (SELECT correlation_id, job_name, finished_at, drop_percentage,
             if(count(*) OVER recent >= 3, median(drop_percentage) OVER recent, NULL) AS baseline
      FROM logged_run_metrics WHERE status = 'success' AND job_name IS NOT NULL AND isfinite(drop_percentage)
      WINDOW recent AS (
          PARTITION BY job_name ORDER BY finished_at, correlation_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
