-- The sheet's hours beside each report's, per batch.
SELECT
    batch, coalesce(max(n), 1) AS task_factor, count(*) FILTER (first_day IS NULL) AS dropped_rows,
    sum(final_hours) AS sheet_hours, task_factor * sheet_hours AS project_hours,
    task_factor * sum(if(first_day IS NULL, final_hours, 0)) AS dropped_hours,
    task_factor * sum(if(first_day IS NULL, 0, final_hours)) AS merged_hours,
    task_factor * sum(billing_hours) AS project_billing,
    task_factor * sum(billing_hours * coalesce(month_count, 0)) AS merged_billing
FROM sheet
LEFT JOIN (SELECT row_id, count(*) AS month_count FROM sheet_months GROUP BY ALL) USING (row_id)
LEFT JOIN (SELECT batch, count(*) AS n FROM listed GROUP BY ALL) USING (batch)
GROUP BY batch
