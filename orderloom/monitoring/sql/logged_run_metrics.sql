-- uses: parse_job_logs
SELECT correlation_id, report ->> '$.job_name' AS job_name, logged_at AS finished_at,
       report ->> '$.status' AS status, report ->> '$.error' AS error,
       (report ->> '$.input_row_count')::BIGINT AS input_row_count,
       (report ->> '$.output_row_count')::BIGINT AS output_row_count,
       (report ->> '$.dropped_rows')::BIGINT AS dropped_rows,
       (report ->> '$.drop_percentage')::DOUBLE AS drop_percentage,
       (report ->> '$.duration_seconds')::DOUBLE AS duration_seconds
FROM (SELECT *, if(json_valid(message[13:]), message[13:], NULL)::JSON AS report
      FROM parse_job_logs WHERE is_structured AND starts_with(message, 'JOB_METRICS '))
WHERE json_type(report) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY correlation_id ORDER BY logged_at DESC, event_id DESC) = 1
