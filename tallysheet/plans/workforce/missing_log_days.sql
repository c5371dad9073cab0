-- Assigned weekdays, and those without an entry, per worker and month.
SELECT
    worker_id, strftime(day, '%Y-%m') AS report_month, count(*)::INT AS due_days,
    (count(*) FILTER (sent IS NULL))::INT AS missing_days, min(day) FILTER (sent IS NULL) AS first_missing_day
FROM (SELECT DISTINCT worker_id, day FROM sheet_days WHERE worker_id != '' AND isodow(day) <= 5 AND day <= '2025-12-31')
LEFT JOIN (SELECT DISTINCT worker_id, work_day AS day, true AS sent FROM dated_logs) USING (worker_id, day)
GROUP BY ALL
