-- with: valid_rows, verdicts
SELECT batch, valid_rows.*
FROM verdicts JOIN batch_rows USING (batch) JOIN valid_rows USING (file_id, source_row_number)
WHERE status = 'success'
