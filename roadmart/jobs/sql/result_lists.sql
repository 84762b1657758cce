SELECT report_id, reported_at, if(json_type(document, '$.results') = 'ARRAY', document -> '$.results[*]', NULL) AS results
FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM test_reports)
