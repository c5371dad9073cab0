-- Each task's root and depth, and the totals of the tasks under it.
WITH RECURSIVE nodes AS (
    SELECT task_id, batch, task ->> 'parent' AS parent_id, coalesce(total, 0) AS own_hours
    FROM listed LEFT JOIN (SELECT batch, sum(final_hours) AS total FROM sheet WHERE batch != '' GROUP BY ALL) USING (batch)
    WHERE task_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY fetch_id, task_pos) = 1
),
paths AS (
    SELECT n.task_id, n.own_hours, [n.task_id] AS path FROM nodes n ANTI JOIN nodes p ON p.task_id = n.parent_id
    UNION ALL
    SELECT n.task_id, n.own_hours, list_append(path, n.task_id) FROM paths p JOIN nodes n ON n.parent_id = p.task_id
),
subtrees AS (
    SELECT task_id, count(*) AS subtree_tasks, sum(own_hours) AS subtree_hours
    FROM (SELECT unnest(path) AS task_id, own_hours FROM paths) GROUP BY ALL
)
SELECT task_id, batch, nodes.own_hours, path[1] AS root_id, (len(path) - 1)::INT AS depth, subtree_tasks, subtree_hours
FROM nodes LEFT JOIN paths USING (task_id) LEFT JOIN subtrees USING (task_id)
