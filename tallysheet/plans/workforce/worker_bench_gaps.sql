-- Runs of at least seven free days between busy ones, with the time logged in them.
SELECT g.*, count(log_id) AS entry_count, coalesce(sum(logged_min), 0) / 60 AS logged_hours
FROM (
    SELECT
        worker_id, day + 1 AS gap_start, lead(day) OVER (PARTITION BY worker_id ORDER BY day) - 1 AS gap_end,
        (gap_end - gap_start + 1)::INT AS gap_days
    FROM (SELECT DISTINCT worker_id, day FROM sheet_days WHERE worker_id != '') QUALIFY gap_days >= 7
) g
LEFT JOIN entries e ON e.worker_id = g.worker_id AND work_day BETWEEN gap_start AND gap_end
GROUP BY ALL
