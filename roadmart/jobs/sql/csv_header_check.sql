-- with: csv_headers
SELECT file_id, list_has_all(names, required) AS usable,
       coalesce(array_to_string(list_sort([name FOR name IN required IF name NOT IN names]), ', '), '')
           AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct([name FOR name IN names IF name NOT IN required])), ', '), '')
           AS extra_columns,
       (SELECT count(*) FROM csv_lines WHERE csv_lines.file_id = csv_headers.file_id AND source_row_number >= 0)
           AS data_lines
FROM csv_headers
