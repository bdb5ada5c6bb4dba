-- uses: upload_records
WITH heading AS (
    SELECT file_id, snapshot, table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM (SELECT *, @fields(header) AS names FROM upload_files)
), cell AS (
    SELECT *, if(regexp_full_match(text, '[+-]?[0-9]+'), text, NULL) AS digits
    FROM (SELECT file_id, unnest(fields) AS text, generate_subscripts(fields, 1) AS place FROM upload_records)
    WHERE text IS NOT NULL
)
SELECT snapshot, table_name, place::INT AS column_position, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN count(TRY_CAST(digits AS INT)) = count(text) THEN 'int'
            WHEN count(TRY_CAST(digits AS BIGINT)) = count(text) THEN 'bigint'
            WHEN count(@amount(text)) = count(text) THEN 'double'
            WHEN count(@time(text)) = count(text) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(text) AS n_values,
       inferred_type IN ('int', 'bigint') AND bool_or(regexp_matches(text, '^0[0-9]')) AS loses_zeros
FROM heading LEFT JOIN cell USING (file_id, place)
GROUP BY snapshot, table_name, place, column_name
