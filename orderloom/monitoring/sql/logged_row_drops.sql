-- uses: parse_job_logs
SELECT logged_at::DATE AS log_date, said.source AS table_name, split_part(said.why, ' ', 1) AS reason,
       split_part(said.why, '''', 2) AS column_name, sum(said.n::BIGINT)::BIGINT AS rows_dropped,
       max(said.n::BIGINT) AS largest_drop, count(DISTINCT correlation_id) AS n_runs
FROM (SELECT *, regexp_extract(
                    message, '^\[([a-z_]+)\] (\d{1,12}) rows dropped: (duplicate|(?:null|malformed) in ''[a-z_]+'')$',
                    ['source', 'n', 'why']) AS said
      FROM parse_job_logs WHERE is_structured)
WHERE said.n <> ''
GROUP BY ALL
