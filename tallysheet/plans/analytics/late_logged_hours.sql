-- Each work month's hours by how many months later they were sent.
SELECT
    *, sum(logged_hours) OVER (whole ORDER BY months_late) AS known_hours,
    if(sum(logged_hours) OVER whole > 1e-6, known_hours / sum(logged_hours) OVER whole, NULL) AS known_share
FROM (
    SELECT
        work_month, greatest(date_diff('month', work_day, submitted_at::DATE), 0)::INT AS months_late,
        count(*) AS entry_count, sum(logged_min) / 60 AS logged_hours
    FROM entries WHERE submitted_at IS NOT NULL GROUP BY ALL
)
WINDOW whole AS (PARTITION BY work_month)
