-- Each column of the project sheet with its header, blank cells and total.
WITH types AS (
    SELECT type, 20 + row_number() OVER (ORDER BY type) AS col_no FROM (SELECT DISTINCT upper(work_type) AS type FROM sheet)
),
type_hours AS (SELECT batch, upper(work_type) AS type, sum(raw.final_hours) AS hours FROM counted GROUP BY ALL),
sheet_cells AS (
    SELECT
        unnest(range(1, 10)) AS col_no,
        unnest([batch, month_label, client_source, start_date, end_date, tool_type, industry, project, dl]) AS key
    FROM project_rows
    UNION ALL BY NAME
    SELECT unnest(range(10, 21)) AS col_no, unnest([*COLUMNS('_hours$|bonus|penalty|accuracy')]) AS amount FROM project_rows
    UNION ALL BY NAME
    SELECT col_no, type, coalesce(hours, 0) AS amount
    FROM (SELECT batch, unnest((SELECT list(types) FROM types), recursive := true) FROM project_rows)
    LEFT JOIN type_hours USING (batch, type)
)
SELECT
    col_no::INT AS col_no,
    coalesce(
        [
            'Project Batch', 'Month', 'Client Source', 'START DATE', 'COMPLETION DATE', 'Tool TYPE (POLYGON, POLYLINE ETC)',
            'Industry Type', 'Project', 'DL', 'SUM of Effective Work Hour', 'SUM of Bonus', 'SUM of Penalty',
            'SUM of Final Working Hour', 'AVERAGE of Accuracy', 'SUM of Client Billing Hours', 'Remote Hours',
            'Inhouse Hours', 'Internal Logged Hours', 'Other Hours (Excl. Anno+QA)', 'Internal Logged Hours (Anno+QA)'
        ][col_no],
        MAP {'ANNOTATION': 'Annotation Hours', 'QC': 'QC Hours', 'TRACKING': 'Tracking Hours'}[type],
        type
    ) AS header,
    count(*) FILTER (key = '' OR NOT isfinite(amount)) AS blank_cells,
    sum(if(NOT isfinite(amount), 0, amount)) AS total
FROM sheet_cells GROUP BY ALL
