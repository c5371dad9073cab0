-- The form entries in hours.
SELECT log_id, batch, worker_id, work_day, if(isfinite(COLUMNS('_hours$')), COLUMNS('_hours$'), NULL)
FROM (
    SELECT *, raw_logged_min / 60 AS logged_hours, raw_core_min / 60 AS core_hours, raw_other_min / 60 AS other_hours
    FROM entries JOIN entry_hours USING (log_id)
)
