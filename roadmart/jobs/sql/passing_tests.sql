-- with: result_entries
SELECT report_id, position, replace(string_split(unique_id, '.')[-2], '_', ' ') AS label,
       if(json_type(duration) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), TRY_CAST(duration AS DOUBLE), NULL) AS seconds
FROM result_entries WHERE status = 'pass'
