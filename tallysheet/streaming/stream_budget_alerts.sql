-- The first work day on which each batch's logged hours reach each share of its billing hours.
SELECT batch, threshold_percent, budget_hours, min(work_day) AS reached_day, arg_min(so_far, work_day) / 60 AS hours_by_then
FROM (
    SELECT batch, unnest([50, 100, 150]) AS threshold_percent, sum(billing_hours) AS budget_hours
    FROM sheet WHERE batch != '' GROUP BY batch HAVING budget_hours > 0
)
JOIN (
    SELECT batch, work_day, sum(logged_min) OVER (PARTITION BY batch ORDER BY work_day) AS so_far
    FROM entries WHERE work_day IS NOT NULL
) USING (batch)
WHERE so_far * 100 >= budget_hours * 60 * threshold_percent GROUP BY ALL
