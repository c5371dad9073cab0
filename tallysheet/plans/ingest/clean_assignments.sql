-- The assignments with typed cells.
SELECT
    row_id, batch, worker_id, resource_label AS resource_type, upper(work_type) AS work_type, start_at, end_at,
    first_day IS NOT NULL AS has_period,
    if(isfinite(COLUMNS('_hours$|bonus|penalty')), COLUMNS('_hours$|bonus|penalty'), NULL),
    coalesce(rating, 0) AS accuracy, if(contains(s.accuracy, '%'), 0, coalesce(rating, 0)) AS project_accuracy
FROM (SELECT * EXCLUDE (effective_hours, final_hours, bonus, penalty, billing_hours), raw.* FROM sheet) s
