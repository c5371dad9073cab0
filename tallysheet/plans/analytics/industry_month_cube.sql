-- Hours and headcount for every subset of month, industry and resource class.
SELECT total_level, coalesce(COLUMNS('report_month|industry|resource_class'), 'ALL'), COLUMNS('_hours$|_count$')
FROM (
    SELECT
        grouping(report_month, industry, resource_class)::INT AS total_level, report_month, industry, resource_class,
        sum(final_hours * share) AS final_hours, sum(effective_hours * share) AS effective_hours,
        count(DISTINCT row_id) AS assignment_count, count(DISTINCT nullif(worker_id, '')) AS worker_count
    FROM (SELECT *, if(resource_label = 'REMOTE', 'REMOTE', 'INHOUSE') AS resource_class FROM sheet_months)
    JOIN batch_industries USING (batch)
    GROUP BY CUBE (report_month, industry, resource_class) HAVING assignment_count > 0
)
