-- Every problem of every assignment.
WITH cells AS (
    SELECT * FROM (UNPIVOT (FROM text_versions WHERE version = 'before') ON COLUMNS(* EXCLUDE (row_id, edit_id)) INTO NAME name VALUE cell)
    LEFT JOIN readings USING (cell)
),
problems AS (
    SELECT row_id, CASE
        WHEN name = 'start_date' AND moment IS NULL THEN 'bad_start'
        WHEN name = 'batch' AND cell = '' THEN 'blank_batch'
        WHEN name = 'worker_id' AND cell = '' THEN 'blank_worker'
        WHEN cell = '' THEN NULL
        WHEN name = 'end_date' AND moment IS NULL THEN 'bad_end'
        WHEN regexp_matches(name, '_hours|bonus|penalty') AND number IS NULL THEN 'junk_number'
        WHEN regexp_matches(name, '_hours|bonus|penalty') AND isinf(number) THEN 'infinite_number'
        WHEN name = 'accuracy' AND ratio IS NULL THEN 'junk_accuracy'
        WHEN name = 'accuracy' AND contains(cell, '%') THEN 'percent_accuracy' END AS problem
    FROM cells
    UNION SELECT row_id, 'end_before_start' FROM sheet WHERE end_at < start_at
)
SELECT row_id, problem, first_day IS NULL AS quarantined FROM problems JOIN sheet USING (row_id) WHERE problem IS NOT NULL
