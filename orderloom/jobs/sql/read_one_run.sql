-- uses: upload_outputs
SELECT * FROM upload_outputs WHERE run_timestamp = (SELECT min(run_timestamp) FROM upload_outputs)
