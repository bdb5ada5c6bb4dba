WITH event AS (
    SELECT DISTINCT event_id, line, if(json_valid(line), line, NULL)::JSON AS record FROM job_logs
), timed AS (
    SELECT *, CASE WHEN json_type(record, '$.correlation_id') = 'VARCHAR'
                    AND regexp_full_match(record ->> '$.timestamp', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}')
                   THEN try_strptime(record ->> '$.timestamp', '%Y-%m-%d %H:%M:%S,%g') END AS logged_at
    FROM event
)
SELECT event_id, true AS is_structured, logged_at, record ->> '$.level' AS log_level,
       record ->> '$.correlation_id' AS correlation_id, record ->> '$.logger' AS logger,
       record ->> '$.message' AS message, record ->> '$.exception' AS exception
FROM timed WHERE logged_at IS NOT NULL
UNION ALL
SELECT event_id, false, NULL, NULL, NULL, NULL, line, NULL FROM timed WHERE logged_at IS NULL
