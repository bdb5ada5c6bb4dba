-- uses: upload_outputs
SELECT * EXCLUDE (run_timestamp) FROM upload_outputs WHERE run_timestamp = (SELECT max(snapshot) FROM upload_files)
