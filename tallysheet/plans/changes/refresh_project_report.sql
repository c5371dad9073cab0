-- The project report of the edited sheet and the current tasks, and whether the changes concern each batch.
WITH current_tasks AS (
    SELECT batch, industry FROM (
        SELECT task_id, batch, industry, fetched_at AS as_of, NULL AS update_id, false AS is_deleted
        FROM tasks WHERE task_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY fetch_id, task_pos) = 1
        UNION ALL SELECT task_id, batch, industry, updated_at, update_id, is_deleted FROM updates
    )
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY as_of DESC, update_id DESC NULLS FIRST) = 1 AND NOT is_deleted
),
changed AS (
    SELECT batch FROM text_versions SEMI JOIN last_edits USING (row_id)
    UNION SELECT batch FROM (FROM current_tasks EXCEPT ALL SELECT batch, industry FROM tasks)
    UNION SELECT batch FROM (SELECT batch, industry FROM tasks EXCEPT ALL FROM current_tasks)
),
edited AS (
    SELECT sheet_versions.*, coalesce(industry, 'Not Set') AS industry, raw.final_hours AS hours
    FROM sheet_versions LEFT JOIN current_tasks USING (batch) WHERE version = 'after'
)
SELECT
    batch, month_label, client_source, start_date, end_date, tool_type, industry, project, dl,
    if(isfinite(COLUMNS('_hours$|bonus|penalty|accuracy')), COLUMNS('_hours$|bonus|penalty|accuracy'), NULL),
    batch IN (FROM changed) AS touched
FROM (
    SELECT
        batch, month_label, client_source, start_date, end_date, tool_type, industry, project, dl,
        sum(raw.effective_hours) AS effective_hours, sum(raw.bonus) AS bonus, sum(raw.penalty) AS penalty,
        sum(hours) AS final_hours, avg(if(contains(accuracy, '%'), 0, coalesce(rating, 0))) AS accuracy,
        sum(raw.billing_hours) AS billing_hours
    FROM edited GROUP BY ALL
)
JOIN (
    SELECT
        batch,
        sum(if(resource_label = 'REMOTE', hours, 0)) AS remote_hours,
        sum(if(resource_label = 'REMOTE', 0, hours)) AS inhouse_hours,
        coalesce(logged, 0) AS logged_hours, coalesce(other, 0) AS other_hours, coalesce(core, 0) AS core_hours,
        sum(if(upper(work_type) = 'ANNOTATION', hours, 0)) AS annotation_hours,
        sum(if(upper(work_type) = 'QC', hours, 0)) AS qc_hours,
        sum(if(upper(work_type) = 'TRACKING', hours, 0)) AS tracking_hours,
        sum(if(upper(work_type) IN ('ANNOTATION', 'QC', 'TRACKING'), 0, hours)) AS other_type_hours
    FROM edited LEFT JOIN (
        SELECT batch, sum(raw_logged_min) / 60 AS logged, sum(raw_other_min) / 60 AS other, sum(raw_core_min) / 60 AS core
        FROM entries GROUP BY ALL
    ) USING (batch)
    GROUP BY ALL
) USING (batch)
