-- Every dropdown field of every listed task.
SELECT fetch_id, task_pos, field_id, coalesce(value_kind, 'absent') AS value_kind, coalesce(label, 'Not Set') AS label
FROM (
    SELECT fetch_id, task_pos, unnest((SELECT list(field_id) FROM definitions WHERE field_type = 'drop_down')) AS field_id
    FROM listed
)
LEFT JOIN field_labels USING (fetch_id, task_pos, field_id)
