SELECT * FROM feed_rows
