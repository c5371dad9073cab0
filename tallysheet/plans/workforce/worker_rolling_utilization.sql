-- Each worker's hours per day and over the trailing 28 days.
SELECT
    worker_id, work_day, logged / 60 AS day_hours, count(*) OVER recent::INT AS window_days,
    sum(logged) OVER recent / 60 AS window_logged_hours, sum(core) OVER recent / 60 AS window_core_hours,
    if(window_logged_hours > 1e-6, window_core_hours / window_logged_hours, NULL) AS utilization
FROM (
    SELECT worker_id, work_day, sum(logged_min) AS logged, sum(core_min) AS core
    FROM entries WHERE worker_id != '' AND work_day IS NOT NULL GROUP BY ALL
)
WINDOW recent AS (PARTITION BY worker_id ORDER BY work_day RANGE INTERVAL 27 DAYS PRECEDING)
