-- The worker-month report's lines, numbered in key order.
SELECT
    row_number() OVER (
        ORDER BY report_month, r.start_date, r.end_date, batch, worker_id, worker_name, client_source, industry,
            tool_type, project, resource_type, allocation, dl, pdl
    ) AS line_no,
    report_month, strftime(start_date, '%Y-%m-%d') AS start_date, strftime(end_date, '%Y-%m-%d') AS end_date,
    batch, worker_id, industry, resource_type,
    if(isfinite(COLUMNS('final_hours|logged_hours')), COLUMNS('final_hours|logged_hours'), NULL)
FROM worker_month_versions r WHERE version = 'before'
