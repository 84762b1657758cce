-- with: valid_rows
SELECT *, max(observed_at) OVER (
    PARTITION BY station_id ORDER BY epoch_us(landed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
FROM valid_rows
