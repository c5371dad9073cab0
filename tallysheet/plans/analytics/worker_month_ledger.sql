-- Shared measures and logged hours per worker and month.
SELECT worker_id, report_month, coalesce(COLUMNS('_count$'), 0), coalesce(COLUMNS('_hours$|bonus|penalty'), 0)
FROM (
    SELECT worker_id, report_month, count(*) AS assignment_count, sum(COLUMNS('_hours$|bonus|penalty') * share)
    FROM sheet_months GROUP BY ALL
)
FULL JOIN (
    SELECT
        worker_id, work_month AS report_month, count(*) AS entry_count,
        sum(logged_min) / 60 AS logged_hours, sum(core_min) / 60 AS core_hours
    FROM entries WHERE work_day IS NOT NULL GROUP BY ALL
) USING (worker_id, report_month)
