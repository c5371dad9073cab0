-- Days on which a worker logged more than 24 hours.
SELECT
    worker_id, work_day, count(*) AS entry_count, sum(logged_min) / 60 AS logged_hours,
    max(logged_min) / 60 AS largest_entry_hours
FROM entries WHERE worker_id != '' AND work_day IS NOT NULL GROUP BY ALL HAVING sum(logged_min) > 1440
