-- Blank, junk and good cells per typed column.
WITH cells AS (
    SELECT 'assignments' AS table_name, column_name, cell
    FROM (UNPIVOT text_versions ON COLUMNS('_hours$|_date$|bonus|penalty|accuracy') INTO NAME column_name VALUE cell)
    WHERE version = 'before'
    UNION ALL SELECT 'time_logs', counter, cell FROM counter_cells
    UNION ALL SELECT 'time_logs', 'work_date', work_date FROM text_logs
),
judged AS (
    SELECT
        *, CASE WHEN column_name = 'accuracy' THEN score WHEN NOT ends_with(column_name, '_date') THEN number END AS value,
        if(ends_with(column_name, '_date'), moment IS NOT NULL, value IS NOT NULL) AS good,
        count(*) OVER (PARTITION BY column_name, cell) AS frequency
    FROM cells JOIN readings USING (cell)
)
SELECT
    table_name, column_name, count(*) FILTER (cell = '') AS blank_cells,
    count(*) FILTER (cell != '' AND NOT good) AS junk_cells, count(*) FILTER (good) AS good_cells,
    count(*) FILTER (value < 0) AS negative_cells, count(*) FILTER (isinf(value)) AS infinite_cells,
    first(cell ORDER BY frequency DESC, cell) FILTER (cell != '' AND NOT good) AS top_junk
FROM judged GROUP BY ALL
