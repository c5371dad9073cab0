-- Credited and logged hours per batch and worker of either sheet.
SELECT
    batch, worker_id,
    CASE WHEN entry_count IS NULL THEN 'not_logged' WHEN assignment_count IS NULL THEN 'not_assigned' ELSE 'both' END AS status,
    coalesce(COLUMNS('_count$'), 0), effective_hours, core_hours, logged_hours,
    if(effective_hours > 0, core_hours / effective_hours, NULL) AS core_ratio
FROM (SELECT batch, worker_id, count(*) AS assignment_count, sum(effective_hours) AS effective_hours FROM sheet GROUP BY ALL)
FULL JOIN (
    SELECT batch, worker_id, count(*) AS entry_count, sum(core_min) / 60 AS core_hours, sum(logged_min) / 60 AS logged_hours
    FROM entries GROUP BY ALL
) USING (batch, worker_id)
