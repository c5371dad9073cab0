-- Quantiles of the batches' spans and hours per industry.
SELECT
    industry, count(*) AS batch_count, quantile_cont(span, 0.5) AS median_days, quantile_cont(span, 0.9) AS p90_days,
    max(span)::INT AS max_days, quantile_cont(total, 0.5) AS median_hours, quantile_cont(total, 0.9) AS p90_hours
FROM (
    SELECT batch, max(last_day) - min(first_day) + 1 AS span, sum(final_hours) AS total
    FROM sheet WHERE first_day IS NOT NULL AND batch != '' GROUP BY ALL
)
JOIN batch_industries USING (batch) GROUP BY ALL
