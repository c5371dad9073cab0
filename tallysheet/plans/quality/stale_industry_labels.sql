-- Batches and hours per pair of the sheet's and the tracker's industry.
SELECT
    typed AS sheet_industry, industry,
    CASE WHEN typed = '' THEN 'not_in_sheet' WHEN upper(typed) = upper(industry) THEN 'same'
        WHEN industry = 'Not Set' THEN 'not_in_tracker' ELSE 'different' END AS verdict,
    count(DISTINCT batch) AS batch_count, count(*) AS assignment_count, sum(final_hours) AS final_hours
FROM (SELECT *, regexp_replace(sheet_industry, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS typed FROM sheet)
JOIN batch_industries USING (batch) GROUP BY ALL
