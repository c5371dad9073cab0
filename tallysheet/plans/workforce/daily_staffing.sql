-- What is in progress on each day, per industry.
SELECT
    industry, day AS staffed_day, count(*) AS assignment_count, count(DISTINCT nullif(worker_id, '')) AS worker_count,
    count(DISTINCT nullif(batch, '')) AS batch_count, sum(final_hours / (last_day - first_day + 1)) AS final_hours
FROM sheet_days JOIN batch_industries USING (batch) GROUP BY ALL
