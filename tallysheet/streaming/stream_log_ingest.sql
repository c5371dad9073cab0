-- Entries per outcome and work month.
SELECT
    CASE WHEN work_day IS NULL THEN 'undated' WHEN batch = '' THEN 'blank_batch' WHEN worker_id = '' THEN 'blank_worker'
        ELSE 'accepted' END AS outcome,
    coalesce(work_month, '') AS work_month, count(*) AS entry_count, count(DISTINCT log_id) AS distinct_ids,
    sum(logged_min) / 60 AS logged_hours
FROM entries GROUP BY ALL
