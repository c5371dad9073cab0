-- Batches without an industry, with the cause.
SELECT
    batch,
    CASE WHEN value_kind IS NULL THEN 'no_task' WHEN value_kind IN ('absent', 'null') THEN 'no_value' ELSE 'unresolved' END
        AS reason,
    coalesce(COLUMNS('_count$|_hours$'), 0)
FROM batch_industries
LEFT JOIN (SELECT batch, count(*) AS assignment_count, sum(final_hours) AS final_hours FROM sheet GROUP BY ALL) USING (batch)
LEFT JOIN (SELECT batch, count(*) AS entry_count, sum(logged_min) / 60 AS logged_hours FROM entries GROUP BY ALL) USING (batch)
WHERE industry = 'Not Set'
