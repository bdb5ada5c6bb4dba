-- Every data line as a list of fields, beside the names in the header of its file.
SELECT file_id, snapshot, table_name, @fields(header) AS names, @fields(line) AS fields
FROM upload_files JOIN upload_lines USING (file_id)
WHERE trim(line, ' ') <> ''
