-- Final hours for every batch and every work type, 0 where they never meet.
SELECT
    batch, work_type,
    coalesce(MAP {'ANNOTATION': 'Annotation Hours', 'QC': 'QC Hours', 'TRACKING': 'Tracking Hours'}[work_type], work_type)
        AS header,
    if(NOT isfinite(hours), NULL, coalesce(hours, 0)) AS final_hours
FROM (SELECT batch, unnest((SELECT list(DISTINCT upper(work_type)) FROM sheet)) AS work_type FROM sheet GROUP BY batch)
LEFT JOIN (SELECT batch, upper(work_type) AS work_type, sum(raw.final_hours) AS hours FROM sheet GROUP BY ALL)
    USING (batch, work_type)
