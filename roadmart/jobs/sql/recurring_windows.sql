-- with: judged_feed, network_mark
WITH RECURSIVE runs AS (
    SELECT 1 AS step, mark, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS landed_before FROM network_mark
    UNION ALL
    SELECT step + 1,
           greatest(mark, (
               SELECT CASE WHEN count(rejection_reason) * 10000000 < count(*) * 99995
                           THEN max(observed_at) FILTER (rejection_reason IS NULL) END
               FROM judged_feed
               WHERE landed_at < landed_before AND (mark IS NULL OR observed_at >= mark - INTERVAL 24 HOUR))),
           'infinity'::TIMESTAMPTZ
    FROM runs WHERE step < 3
)
SELECT *, ['first', 'second', 'replay'][step] AS batch, mark - INTERVAL 24 HOUR AS start_at, NULL::TIMESTAMP AS end_at
FROM runs
