-- Batches named by several tasks, and the hours counted too often.
SELECT
    shared.*, coalesce(n, 0) AS assignment_count, coalesce(hours, 0) AS final_hours,
    final_hours * (task_count - 1) AS excess_hours
FROM (
    SELECT batch, count(*) AS task_count, count(DISTINCT task_id) AS distinct_tasks, count(DISTINCT industry) AS industry_count
    FROM tasks GROUP BY ALL HAVING task_count > 1
) shared
LEFT JOIN (SELECT batch, count(*) AS n, sum(final_hours) AS hours FROM sheet GROUP BY ALL) USING (batch)
