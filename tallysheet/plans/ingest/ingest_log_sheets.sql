-- The data lines of time form tabs under fixed columns.
WITH expected (name, header) AS (
    VALUES
        ('batch', 'Project you worked on'), ('worker_id', 'Your Worker ID'), ('annotation_min', 'Annotation Time (Minutes)'),
        ('qa_min', 'QA Time (Minutes)'), ('crosscheck_min', 'Crosscheck Time (Minutes)'),
        ('meeting_min', 'Meeting Time (Minutes)'), ('study_min', 'Project Study (Minutes)'),
        ('training_min', 'Resource Training (Minutes)'), ('support_min', 'Q&A Group support (Minutes)'),
        ('documentation_min', 'Documentation (Minutes)'), ('demo_min', 'Demo (Minutes)'),
        ('break_min', 'Break Time (Minutes)'), ('downtime_min', 'Server Downtime (Minutes)'),
        ('free_min', 'Free time (Minutes)')
),
headers AS (SELECT tab_id, unnest(cells) AS header, generate_subscripts(cells, 1) AS place FROM sheet_rows WHERE line_no = 1),
lines AS (
    PIVOT (FROM sheet_rows LEFT JOIN headers USING (tab_id) LEFT JOIN expected USING (header))
    ON name IN (
        'batch', 'worker_id', 'annotation_min', 'qa_min', 'crosscheck_min', 'meeting_min', 'study_min', 'training_min',
        'support_min', 'documentation_min', 'demo_min', 'break_min', 'downtime_min', 'free_min'
    )
    USING arg_max(coalesce(cells[place], ''), place) GROUP BY tab_id, line_no, tab_kind
)
SELECT tab_id, line_no, coalesce(COLUMNS(* EXCLUDE (tab_id, line_no, tab_kind)), '0')
FROM lines WHERE tab_kind = 'time_logs' AND line_no > 1
