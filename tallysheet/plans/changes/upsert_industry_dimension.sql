-- Each task as listed, or as last updated if that was later.
WITH listing AS (
    FROM tasks WHERE task_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY fetch_id, task_pos) = 1
),
applying AS (
    SELECT updates.* FROM updates LEFT JOIN listing USING (task_id) WHERE fetched_at IS NULL OR updated_at > fetched_at
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT task_id, batch, industry, 'listing' AS origin, fetched_at AS as_of FROM listing ANTI JOIN applying USING (task_id)
UNION ALL
SELECT task_id, batch, industry, 'feed', updated_at FROM applying WHERE NOT is_deleted
