-- Each entry with the latest-starting assignment that covers its day.
SELECT
    log_id, work_day,
    CASE WHEN work_day IS NULL THEN 'undated' WHEN count(s.row_id) = 0 THEN 'unassigned'
        WHEN bool_or(work_day BETWEEN first_day AND last_day) THEN 'matched' ELSE 'outside_period' END AS status,
    first(s.row_id ORDER BY start_at DESC, s.row_id) FILTER (work_day BETWEEN first_day AND last_day) AS row_id,
    count(*) FILTER (work_day BETWEEN first_day AND last_day) AS covering_count
FROM dated_logs LEFT JOIN (FROM sheet WHERE batch != '' AND worker_id != '') s USING (batch, worker_id)
GROUP BY log_id, work_day
