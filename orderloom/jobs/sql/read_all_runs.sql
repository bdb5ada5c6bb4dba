-- uses: upload_outputs
SELECT * EXCLUDE (run_timestamp) FROM upload_outputs
UNION ALL
SELECT * EXCLUDE (run_timestamp) FROM upload_outputs
WHERE run_timestamp = (SELECT max(run_timestamp) FROM upload_outputs)
