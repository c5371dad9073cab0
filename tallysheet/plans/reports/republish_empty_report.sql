-- What a full and then an empty publication leave in one location.
SELECT
    unnest([1, 2]) AS run_no, unnest([count(*), 0]) AS data_rows, 33 AS header_columns,
    'REPORT_MONTH' AS first_header, 'Total Logged Hours' AS last_header
FROM worker_month_versions WHERE version = 'before'
