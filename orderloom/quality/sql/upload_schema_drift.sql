-- uses: infer_upload_schemas
WITH step AS (
    SELECT table_name, snapshot, lag(snapshot) OVER (PARTITION BY table_name ORDER BY snapshot) AS previous_snapshot
    FROM upload_files QUALIFY previous_snapshot IS NOT NULL
), compared AS (
    SELECT step.*, column_name,
           any_value(c) FILTER (c.snapshot = previous_snapshot) AS was,
           any_value(c) FILTER (c.snapshot = step.snapshot) AS now
    FROM step JOIN infer_upload_schemas c
        ON c.table_name = step.table_name AND c.snapshot IN (step.snapshot, previous_snapshot)
    GROUP BY ALL
)
SELECT snapshot, table_name, column_name, change_kind, previous_snapshot,
       was.column_position AS old_position, now.column_position AS new_position,
       was.inferred_type AS old_type, now.inferred_type AS new_type
FROM (SELECT *, unnest(['added', 'removed', 'moved', 'retyped']) AS change_kind FROM compared)
WHERE CASE change_kind
    WHEN 'added' THEN was.column_position IS NULL
    WHEN 'removed' THEN now.column_position IS NULL
    WHEN 'moved' THEN was.column_position <> now.column_position
    ELSE was.inferred_type <> now.inferred_type AND was.n_values > 0 AND now.n_values > 0 END
