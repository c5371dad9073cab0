-- The data lines of assignment tabs under fixed columns.
WITH expected (name, header) AS (
    VALUES
        ('batch', 'Project Batch'), ('month_label', 'Month'), ('client_source', 'Client Source'),
        ('start_date', 'START DATE'), ('end_date', 'COMPLETION DATE'), ('tool_type', 'Tool TYPE (POLYGON, POLYLINE ETC)'),
        ('industry', 'Industry Type'), ('project', 'Project'), ('dl', 'DL'), ('pdl', 'PDL'), ('worker_id', 'Worker ID'),
        ('worker_name', 'Full Name'), ('resource_type', 'Resource Type'), ('allocation', 'Resource Allocation'),
        ('work_type', 'Type'), ('effective_hours', 'Effective Work Hour'), ('final_hours', 'Final Working Hour'),
        ('bonus', 'Bonus'), ('penalty', 'Penalty'), ('billing_hours', 'Client Billing Hours'), ('accuracy', 'Accuracy')
),
headers AS (SELECT tab_id, unnest(cells) AS header, generate_subscripts(cells, 1) AS place FROM sheet_rows WHERE line_no = 1),
lines AS (
    PIVOT (FROM sheet_rows LEFT JOIN headers USING (tab_id) LEFT JOIN expected USING (header))
    ON name IN (
        'batch', 'month_label', 'client_source', 'start_date', 'end_date', 'tool_type', 'industry', 'project', 'dl', 'pdl',
        'worker_id', 'worker_name', 'resource_type', 'allocation', 'work_type', 'effective_hours', 'final_hours', 'bonus',
        'penalty', 'billing_hours', 'accuracy'
    )
    USING arg_max(coalesce(cells[place], ''), place) GROUP BY tab_id, line_no, tab_kind
)
SELECT tab_id, line_no, coalesce(COLUMNS(* EXCLUDE (tab_id, line_no, tab_kind)), '')
FROM lines WHERE tab_kind = 'assignments' AND line_no > 1
