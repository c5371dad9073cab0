-- Runs of a worker's entries with at most 30 minutes between neighbours.
SELECT
    worker_id, min(submitted_at) AS first_at, max(submitted_at) AS last_at, count(*) AS entry_count,
    min(work_day) AS first_work_day, max(work_day) AS last_work_day, sum(logged_min) / 60 AS logged_hours
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY worker_id ORDER BY submitted_at) AS sitting
    FROM (
        SELECT *, submitted_at - lag(submitted_at) OVER (PARTITION BY worker_id ORDER BY submitted_at) AS pause
        FROM entries WHERE submitted_at IS NOT NULL AND worker_id != ''
    )
)
GROUP BY worker_id, sitting
