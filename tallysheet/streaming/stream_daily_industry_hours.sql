-- Hours per day sent and industry.
SELECT
    submitted_at::DATE AS sent_day, industry, count(*) AS entry_count, sum(logged_min) / 60 AS logged_hours,
    sum(core_min) / 60 AS core_hours, sum(other_min) / 60 AS other_hours
FROM entries JOIN batch_industries USING (batch) WHERE submitted_at IS NOT NULL GROUP BY ALL
