-- Monthly hours under the industry last given to the batch when each entry was sent.
SELECT
    strftime(submitted_at, '%Y-%m') AS sent_month, coalesce(industry, 'Not Set') AS industry, count(*) AS entry_count,
    sum(logged_min) / 60 AS logged_hours, sum(core_min) / 60 AS core_hours
FROM entries e
ASOF LEFT JOIN (
    SELECT batch, updated_at, arg_max(industry, update_id) AS industry
    FROM updates WHERE NOT is_deleted AND batch != '' GROUP BY ALL
) u ON e.batch = u.batch AND e.submitted_at >= u.updated_at
WHERE submitted_at IS NOT NULL GROUP BY ALL
