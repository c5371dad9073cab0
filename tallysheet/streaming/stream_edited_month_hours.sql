-- Shared hours per month and project of the edited sheet.
SELECT
    report_month, project, count(*) AS assignment_count,
    sum(effective_hours * share) AS effective_hours, sum(final_hours * share) AS final_hours
FROM version_months WHERE version = 'after' GROUP BY ALL
