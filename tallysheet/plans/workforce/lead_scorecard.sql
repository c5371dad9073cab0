-- Totals and accuracies per pair of leads.
SELECT
    pdl, dl, count(*) AS assignment_count, count(DISTINCT nullif(worker_id, '')) AS worker_count, count(rating) AS rated_count,
    sum(final_hours) AS final_hours, sum(bonus) AS bonus, sum(penalty) AS penalty, avg(coalesce(rating, 0)) AS mean_accuracy,
    sum(rating * weight) / sum(weight) AS weighted_accuracy
FROM (SELECT *, if(rating IS NOT NULL AND final_hours > 0, final_hours, NULL) AS weight FROM sheet) GROUP BY ALL
