-- Whether each task list was read from page 0 to its first short page.
SELECT
    list_id, responses, unreadable, task_count, coalesce(distinct_tasks, 0) AS distinct_tasks, end_page,
    list_min([n FOR n IN range(responses + 1) IF NOT list_contains(read_pages, n)])::INT AS first_gap,
    coalesce(end_page < first_gap, false) AS is_complete
FROM (
    SELECT
        list_id, count(*) AS responses, count(*) FILTER (NOT readable) AS unreadable,
        sum(len(page_tasks))::BIGINT AS task_count, min(page_no) FILTER (readable AND len(page_tasks) < 100) AS end_page,
        list(if(readable, page_no, -1)) AS read_pages
    FROM answers GROUP BY ALL
)
LEFT JOIN (SELECT list_id, count(DISTINCT task_id) AS distinct_tasks FROM listed GROUP BY ALL) USING (list_id)
