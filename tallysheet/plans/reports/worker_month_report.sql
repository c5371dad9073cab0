-- Assignments per month of their period, with the worker's logged time on the batch.
SELECT
    report_month, start_date, end_date, batch, worker_id, worker_name, client_source, industry, tool_type, project,
    resource_type, allocation, dl, pdl,
    if(isfinite(COLUMNS('_hours$|bonus|penalty|accuracy')), COLUMNS('_hours$|bonus|penalty|accuracy'), NULL)
FROM worker_month_versions WHERE version = 'before'
