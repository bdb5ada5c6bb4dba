-- uses: upload_outputs, validate_uploads
WITH gated AS (
    SELECT snapshot, sum(row_count)::BIGINT AS rows_in, coalesce(max(rows_out), 0) AS rows_out,
           CASE WHEN NOT bool_and(file_present) THEN 'missing_file'
                WHEN sum(row_count) = 0 THEN 'empty_input'
                WHEN bool_or(missing_columns <> '') THEN 'missing_columns'
                WHEN max(rows_out) IS NULL THEN 'empty_result' END AS error_kind
    FROM validate_uploads
    LEFT JOIN (SELECT run_timestamp AS snapshot, count(*) AS rows_out FROM upload_outputs GROUP BY 1) USING (snapshot)
    GROUP BY snapshot
)
SELECT snapshot, if(error_kind IS NULL, 'success', 'failed') AS status, error_kind,
       if(error_kind = 'missing_file', 0, rows_in) AS input_row_count, rows_out AS output_row_count,
       if(error_kind IS NULL, rows_in - rows_out, 0) AS dropped_rows,
       if(error_kind IS NULL, round(100 * (rows_in - rows_out) / rows_in, 2), 0) AS drop_percentage
FROM gated
