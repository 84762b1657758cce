-- with: valid_rows
-- The gate's verdict on each batch in `batch_rows`, where a batch without rows has one row of nulls.
SELECT *, CASE WHEN accepted_rows = 0 THEN 'empty'
               WHEN rejection_rate >= 0.01 OR distinct_observations < accepted_rows THEN 'gate_failed'
               ELSE 'success' END AS status
FROM (SELECT batch, count(file_id) AS window_rows, count(observation_id) AS accepted_rows,
             window_rows - accepted_rows AS rejected_rows,
             count(DISTINCT observation_id) AS distinct_observations,
             min(observed_at) AS min_observed_at, max(observed_at) AS max_observed_at,
             greatest(window_rows, 1) AS divisor, 2000000 * rejected_rows + divisor AS halves,
             (halves // (2 * divisor) - (halves % (4 * divisor) = 2 * divisor)::INT) / 1e6 AS rejection_rate
      FROM batch_rows LEFT JOIN valid_rows USING (file_id, source_row_number)
      GROUP BY batch)
