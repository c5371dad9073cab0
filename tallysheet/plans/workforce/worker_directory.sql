-- One record per worker id.
SELECT
    worker_id, first(name ORDER BY frequency DESC, name) FILTER (name != '') AS worker_name,
    count(DISTINCT nullif(s.worker_name, '')) AS name_variants, count(*) AS assignment_count,
    count(DISTINCT nullif(batch, '')) AS batch_count, min(first_day) AS first_day, max(last_day) AS last_day,
    arg_max(resource_label = 'REMOTE', (start_at, row_id)) FILTER (s.first_day IS NOT NULL) AS is_remote,
    arg_max(dl, (start_at, row_id)) FILTER (s.first_day IS NOT NULL) AS dl
FROM (
    SELECT
        *, regexp_replace(worker_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS name,
        count(*) OVER (PARTITION BY worker_id, name) AS frequency
    FROM sheet WHERE worker_id != ''
) s
GROUP BY ALL
