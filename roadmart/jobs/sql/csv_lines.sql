-- Every line that is not blank, split into fields and numbered; the header is line -1.
SELECT file_id, station_id, generate_subscripts(lines, 1) - 2 AS source_row_number,
       unnest([[if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
                FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
               FOR line IN lines]) AS cells
FROM (SELECT *, [line FOR line IN string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                 IF trim(line, E' \t') <> ''] AS lines
      FROM csv_files)
