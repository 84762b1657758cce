-- with: batch_rows = file_batches, verdicts
SELECT batch AS file_id, check_name, check_value::DOUBLE AS check_value, threshold::DOUBLE AS threshold, passed,
       bool_and(passed) OVER (PARTITION BY batch) AS gate_passed
FROM verdicts, LATERAL (
    VALUES ('rejection_rate_below_1_percent', rejection_rate, 0.01, rejection_rate < 0.01),
           ('accepted_rows_positive', accepted_rows, 1, accepted_rows >= 1),
           ('observation_ids_are_unique', distinct_observations, accepted_rows, distinct_observations = accepted_rows)
) AS checks(check_name, check_value, threshold, passed)
