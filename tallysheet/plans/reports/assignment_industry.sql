-- Each assignment once per task named like its batch.
SELECT row_id, batch, coalesce(industry, 'Not Set') AS industry, fetch_id IS NOT NULL AS has_task
FROM sheet LEFT JOIN tasks USING (batch)
