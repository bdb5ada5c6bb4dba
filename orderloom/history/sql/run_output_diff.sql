-- uses: upload_outputs
SELECT * EXCLUDE (age), count(*) FILTER (age = 2) AS old_count, count(*) FILTER (age = 1) AS new_count
FROM (SELECT * EXCLUDE (run_timestamp), dense_rank() OVER (ORDER BY run_timestamp DESC) AS age FROM upload_outputs)
GROUP BY ALL HAVING old_count <> new_count
