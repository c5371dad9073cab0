-- Each batch's logged hours beside the sums of the reports' logged hours columns, which skip blank cells.
WITH pairs AS (SELECT batch, worker_id, sum(logged_min) / 60 AS hours FROM entries GROUP BY ALL),
merged AS (SELECT batch, worker_id, logged_hours AS shown FROM worker_month_versions WHERE version = 'before'),
project AS (SELECT batch, logged_hours AS shown FROM project_rows)
SELECT batch, coalesce(COLUMNS('_hours$'), 0)
FROM (SELECT batch, sum(hours) AS logged_hours FROM pairs GROUP BY ALL)
LEFT JOIN (SELECT batch, sum(shown) AS project_hours FROM project WHERE isfinite(shown) GROUP BY ALL) USING (batch)
LEFT JOIN (SELECT batch, sum(shown) AS merged_hours FROM merged WHERE isfinite(shown) GROUP BY ALL) USING (batch)
LEFT JOIN (SELECT batch, sum(hours) AS dropped_hours FROM pairs ANTI JOIN merged USING (batch, worker_id) GROUP BY ALL)
    USING (batch)
LEFT JOIN (
    SELECT batch, sum(hours) AS project_blanked_hours
    FROM pairs SEMI JOIN (FROM project WHERE NOT isfinite(shown)) USING (batch) GROUP BY ALL
) USING (batch)
LEFT JOIN (
    SELECT batch, sum(hours) AS merged_blanked_hours
    FROM pairs SEMI JOIN (FROM merged WHERE NOT isfinite(shown)) USING (batch, worker_id) GROUP BY ALL
) USING (batch)
