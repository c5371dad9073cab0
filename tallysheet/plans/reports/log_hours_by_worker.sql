-- Hours per activity for each batch and worker.
SELECT batch, worker_id, entry_count, if(isfinite(COLUMNS('_hours$')), COLUMNS('_hours$'), NULL)
FROM (
    SELECT batch, worker_id, count(*) AS entry_count, sum(COLUMNS('_hours$')), sum(raw_logged_min) / 60 AS logged_hours
    FROM entries JOIN entry_hours USING (log_id) GROUP BY ALL
)
