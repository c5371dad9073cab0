-- Reported downtime in 24-hour windows that start every six hours.
SELECT
    window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS entry_count,
    count(*) FILTER (minutes > 0) AS affected_count, sum(greatest(minutes, 0)) / 60 AS downtime_hours,
    affected_count / entry_count AS affected_share
FROM (
    SELECT minutes, time_bucket(INTERVAL 6 HOURS, submitted_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM activities WHERE activity = 'downtime' AND submitted_at IS NOT NULL
)
GROUP BY window_start
