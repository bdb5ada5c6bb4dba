-- uses: upload_outputs
SELECT * RENAME (run_timestamp AS visible_snapshot) FROM upload_outputs
WHERE run_timestamp = (
    SELECT min(run) FROM (SELECT DISTINCT run_timestamp AS run FROM upload_outputs ORDER BY 1 DESC LIMIT 2))
