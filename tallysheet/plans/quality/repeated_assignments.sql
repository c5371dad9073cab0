-- Assignments equal to an earlier row in all sheet columns.
SELECT row_id, original_row_id, copies, batch, worker_id, final_hours
FROM (
    SELECT row_id, min(row_id) OVER alike AS original_row_id, count(*) OVER alike AS copies
    FROM (SELECT row_id, [*COLUMNS(* EXCLUDE (row_id, edit_id, notes))] AS cells FROM text_versions WHERE version = 'before')
    WINDOW alike AS (PARTITION BY cells)
)
JOIN sheet USING (row_id)
WHERE row_id != original_row_id
