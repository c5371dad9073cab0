-- Totals per booking, beside the totals of its whole batch.
SELECT
    batch, month_label, client_source, start_date, end_date, tool_type, industry, project, dl,
    if(isfinite(COLUMNS('_hours$|bonus|penalty|accuracy')), COLUMNS('_hours$|bonus|penalty|accuracy'), NULL)
FROM project_rows JOIN (
    SELECT
        batch,
        sum(if(upper(work_type) = 'ANNOTATION', raw.final_hours, 0)) AS annotation_hours,
        sum(if(upper(work_type) = 'QC', raw.final_hours, 0)) AS qc_hours,
        sum(if(upper(work_type) = 'TRACKING', raw.final_hours, 0)) AS tracking_hours,
        sum(if(upper(work_type) IN ('ANNOTATION', 'QC', 'TRACKING'), 0, raw.final_hours)) AS other_type_hours
    FROM counted GROUP BY ALL
) USING (batch)
