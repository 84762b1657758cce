SELECT file_id AS batch, file_id, source_row_number FROM feed_rows
