-- Each activity's hours and share per month and industry.
SELECT *, if(sum(hours) OVER whole > 1e-6, hours / sum(hours) OVER whole, NULL) AS hours_share
FROM (
    SELECT work_month, industry, activity, sum(minutes) / 60 AS hours, count(*) FILTER (minutes > 0) AS entries_using
    FROM activities JOIN batch_industries USING (batch) WHERE work_day IS NOT NULL GROUP BY ALL
)
WINDOW whole AS (PARTITION BY work_month, industry)
