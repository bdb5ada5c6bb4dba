SELECT line_id, snapshot, table_name,
       CASE WHEN found_fields = 0 THEN 'blank' WHEN found_fields < expected_fields THEN 'short'
            ELSE 'long' END AS problem,
       expected_fields, found_fields, line
FROM (SELECT *, len(@fields(header))::INT AS expected_fields,
             if(trim(line, ' ') = '', 0, len(@fields(line)))::INT AS found_fields
      FROM upload_lines JOIN upload_files USING (file_id))
WHERE found_fields <> expected_fields
