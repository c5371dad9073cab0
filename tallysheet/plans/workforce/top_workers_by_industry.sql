-- The ten workers with the most final hours per industry.
SELECT industry, row_number() OVER (PARTITION BY industry ORDER BY final_hours DESC, worker_id)::INT AS place, * EXCLUDE (industry)
FROM (
    SELECT
        industry, worker_id, sum(final_hours) AS final_hours, count(DISTINCT nullif(batch, '')) AS batch_count,
        avg(rating) AS mean_accuracy
    FROM sheet JOIN batch_industries USING (batch) WHERE worker_id != '' GROUP BY ALL
)
QUALIFY place <= 10
