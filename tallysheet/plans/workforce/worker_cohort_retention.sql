-- Active workers per first month and months since.
WITH active AS (
    SELECT worker_id, work_day, min(work_day) OVER (PARTITION BY worker_id) AS joined, strftime(joined, '%Y-%m') AS cohort_month
    FROM dated_logs WHERE worker_id != '' AND work_day IS NOT NULL
)
SELECT *, active_workers / cohort_size AS retention
FROM (
    SELECT cohort_month, date_diff('month', joined, work_day)::INT AS months_since, count(DISTINCT worker_id) AS active_workers
    FROM active GROUP BY ALL
)
JOIN (SELECT cohort_month, count(DISTINCT worker_id) AS cohort_size FROM active GROUP BY ALL) USING (cohort_month)
