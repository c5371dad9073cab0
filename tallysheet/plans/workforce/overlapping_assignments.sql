-- Pairs of a worker's assignments on different batches with days in common.
SELECT
    a.row_id AS row_id_a, b.row_id AS row_id_b, worker_id,
    min(day) AS overlap_start, max(day) AS overlap_end, count(*)::INT AS overlap_days
FROM sheet_days a JOIN sheet_days b USING (worker_id, day)
WHERE worker_id != '' AND a.row_id < b.row_id AND a.batch != b.batch GROUP BY ALL
