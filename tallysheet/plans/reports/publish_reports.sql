-- Control totals of the two published reports.
SELECT
    'Project Report' AS report, count(*) AS row_count,
    (SELECT 20 + count(DISTINCT upper(work_type)) FROM sheet)::INT AS column_count,
    count(DISTINCT batch) AS batch_count,
    coalesce(sum(final_hours) FILTER (isfinite(final_hours)), 0) AS final_hours,
    coalesce(sum(logged_hours) FILTER (isfinite(logged_hours)), 0) AS logged_hours
FROM project_rows
UNION ALL
SELECT
    'Merged', count(*), 33, count(DISTINCT batch),
    coalesce(sum(final_hours) FILTER (isfinite(final_hours)), 0),
    coalesce(sum(logged_hours) FILTER (isfinite(logged_hours)), 0)
FROM worker_month_versions WHERE version = 'before'
