-- Shared hours per batch and month, with the running total.
SELECT *, sum(final_hours) OVER (PARTITION BY batch ORDER BY report_month) AS final_hours_to_date
FROM (
    SELECT
        batch, report_month, count(*) AS assignment_count, count(DISTINCT nullif(worker_id, '')) AS worker_count,
        sum(effective_hours * share) AS effective_hours, sum(final_hours * share) AS final_hours
    FROM sheet_months GROUP BY ALL
)
