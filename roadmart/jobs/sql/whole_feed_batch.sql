-- with: feed = delivered_feed
SELECT batch, file_id, source_row_number FROM (SELECT 'all' AS batch) LEFT JOIN feed ON true
