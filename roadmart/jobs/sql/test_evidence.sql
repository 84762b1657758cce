-- with: result_entries
SELECT report_id, results IS NOT NULL AS readable, if(readable, count(position), NULL) AS executed,
       if(readable, count(*) FILTER (status = 'pass'), NULL) AS passed,
       if(readable, count(*) FILTER (failed), NULL) AS failed
FROM result_lists LEFT JOIN result_entries USING (report_id) GROUP BY report_id, readable
