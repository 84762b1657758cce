-- with: judged_feed
-- The rows of each batch in `windows`.
SELECT batch, file_id, source_row_number
FROM windows LEFT JOIN judged_feed
  ON (start_at IS NULL OR observed_at >= start_at) AND (end_at IS NULL OR observed_at <= end_at)
     AND landed_at < landed_before
