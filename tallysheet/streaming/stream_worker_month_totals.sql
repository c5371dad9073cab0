-- Hours per activity, batch, worker and work month.
SELECT
    batch, worker_id, coalesce(work_month, '') AS work_month, count(*) AS entry_count,
    sum(if(isfinite(COLUMNS('_hours$')), COLUMNS('_hours$'), 0)),
    sum(logged_min) / 60 AS logged_hours, max(submitted_at) AS last_submitted_at
FROM entries JOIN entry_hours USING (log_id) GROUP BY ALL
