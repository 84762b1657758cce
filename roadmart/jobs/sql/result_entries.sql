-- with: result_lists
SELECT report_id, reported_at, position, entry ->> 'unique_id' AS unique_id, entry ->> 'status' AS status,
       entry -> 'execution_time' AS duration, coalesce(status NOT IN ('pass', 'success'), true) AS failed
FROM (SELECT report_id, reported_at, unnest(results) AS entry, (generate_subscripts(results, 1) - 1)::INT AS position
      FROM result_lists)
