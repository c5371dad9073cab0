-- The tasks of readable pages.
SELECT
    fetch_id, task_pos, task_id, batch AS task_name, task ->> 'parent' AS parent_id, task ->> 'status' AS status,
    (task ->> 'archived')::BOOLEAN AS archived,
    epoch_ms(nullif(regexp_extract(task ->> 'date_created', '^\d{1,13}$'), '')::BIGINT) AS created_at,
    coalesce(len(fields), 0)::INT AS field_count
FROM listed
