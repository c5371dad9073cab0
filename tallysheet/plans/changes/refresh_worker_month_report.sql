-- Totals per month of the worker-month report of the edited sheet.
SELECT
    report_month,
    report_month IN (SELECT report_month FROM version_months SEMI JOIN last_edits USING (row_id)) AS touched,
    count(*) AS row_count, count(DISTINCT worker_id) AS worker_count,
    sum(if(isfinite(final_hours), final_hours, 0)) AS final_hours,
    sum(if(isfinite(billing_hours), billing_hours, 0)) AS billing_hours,
    sum(if(isfinite(logged_hours), logged_hours, 0)) AS logged_hours
FROM worker_month_versions WHERE version = 'after' GROUP BY report_month
