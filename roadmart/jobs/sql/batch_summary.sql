-- with: batch_rows = whole_feed_batch, verdicts
SELECT * EXCLUDE (batch, divisor, halves) FROM verdicts
