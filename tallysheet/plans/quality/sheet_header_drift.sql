-- Missing, unknown and repeated headers per tab.
WITH expected AS (
    SELECT 'assignments' AS tab_kind, unnest([
        'Project Batch', 'Month', 'Client Source', 'START DATE', 'COMPLETION DATE', 'Tool TYPE (POLYGON, POLYLINE ETC)',
        'Industry Type', 'Project', 'DL', 'PDL', 'Worker ID', 'Full Name', 'Resource Type', 'Resource Allocation', 'Type',
        'Effective Work Hour', 'Final Working Hour', 'Bonus', 'Penalty', 'Client Billing Hours', 'Accuracy'
    ]) AS header
    UNION ALL
    SELECT 'time_logs', unnest([
        'Project you worked on', 'Your Worker ID', 'Annotation Time (Minutes)', 'QA Time (Minutes)',
        'Crosscheck Time (Minutes)', 'Meeting Time (Minutes)', 'Project Study (Minutes)', 'Resource Training (Minutes)',
        'Q&A Group support (Minutes)', 'Documentation (Minutes)', 'Demo (Minutes)', 'Break Time (Minutes)',
        'Server Downtime (Minutes)', 'Free time (Minutes)'
    ])
),
tabs AS (
    SELECT tab_id, tab_kind, count(*) FILTER (line_no > 1) AS data_lines
    FROM sheet_rows SEMI JOIN expected USING (tab_kind) GROUP BY ALL
),
found AS (
    SELECT tab_id, tab_kind, coalesce(cell, '') AS header, count(*) AS n
    FROM (SELECT *, unnest(cells) AS cell FROM sheet_rows WHERE line_no = 1) GROUP BY ALL
)
SELECT
    tab_id, tab_kind, header,
    CASE WHEN wanted IS NULL THEN 'unknown' WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'repeated' END AS problem,
    coalesce(n, 0)::INT AS occurrences, data_lines
FROM (SELECT tab_id, tab_kind, header, true AS wanted FROM tabs JOIN expected USING (tab_kind))
FULL JOIN found USING (tab_id, tab_kind, header)
JOIN tabs USING (tab_id, tab_kind)
WHERE problem IS NOT NULL
