-- Month and batch totals that differ between the sheet and the edited sheet.
SELECT report_month, batch, change, hours_before, hours_after
FROM (
    SELECT
        report_month, batch,
        sum(final_hours * share) FILTER (version = 'before') AS hours_before,
        sum(final_hours * share) FILTER (version = 'after') AS hours_after,
        CASE WHEN hours_before IS NULL THEN 'added' WHEN hours_after IS NULL THEN 'removed'
            WHEN abs(hours_after - hours_before) > 1e-6 THEN 'changed' END AS change
    FROM version_months GROUP BY report_month, batch
)
WHERE change IS NOT NULL
