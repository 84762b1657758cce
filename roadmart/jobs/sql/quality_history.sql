-- with: record_checks
SELECT * FROM record_checks
