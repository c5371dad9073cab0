-- One row per set of entries sent on one day with the same cells.
SELECT sent_day, worker_id, batch, work_date, logged_min / 60 AS logged_hours
FROM (
    SELECT submitted_at::DATE AS sent_day, worker_id, batch, work_date, [*COLUMNS('_min$')], min(log_id) AS log_id
    FROM text_logs WHERE submitted_at IS NOT NULL GROUP BY ALL
)
JOIN entries USING (log_id, worker_id, batch)
