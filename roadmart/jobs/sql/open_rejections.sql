-- with: judged_feed
SELECT station_id, observed_at, count(*) AS rejected_rows, max(landed_at) AS last_landed_at
FROM judged_feed ANTI JOIN (FROM judged_feed WHERE rejection_reason IS NULL) USING (station_id, observed_at)
WHERE observed_at IS NOT NULL
GROUP BY ALL
