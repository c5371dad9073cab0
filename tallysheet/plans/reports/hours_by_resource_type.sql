-- Final hours per batch and resource type, beside the batch's remote and in-house hours.
SELECT batch, resource_type, is_remote, assignment_count, if(isfinite(COLUMNS('_hours$')), COLUMNS('_hours$'), NULL)
FROM (
    SELECT
        *, sum(if(is_remote, final_hours, 0)) OVER (PARTITION BY batch) AS batch_remote_hours,
        sum(if(is_remote, 0, final_hours)) OVER (PARTITION BY batch) AS batch_inhouse_hours
    FROM (
        SELECT
            batch, resource_label AS resource_type, resource_label = 'REMOTE' AS is_remote,
            count(*) AS assignment_count, sum(raw.final_hours) AS final_hours
        FROM sheet GROUP BY ALL
    )
)
