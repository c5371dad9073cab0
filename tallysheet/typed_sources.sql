-- The source tables with their cells read and their JSON decoded, as the jobs' SQL statements see them.
WITH RECURSIVE
last_edits AS (
    SELECT * FROM assignment_edits
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
raw_versions AS (
    SELECT 'before' AS version, * FROM assignments
    UNION ALL BY NAME
    SELECT 'after' AS version, * FROM assignments ANTI JOIN last_edits USING (row_id)
    UNION ALL BY NAME
    SELECT 'after' AS version, * EXCLUDE (edited_at, is_deleted) FROM last_edits WHERE NOT is_deleted
),
text_versions AS (
    SELECT row_id, edit_id, coalesce(COLUMNS(* EXCLUDE (row_id, edit_id)), '') FROM raw_versions
),
text_logs AS (
    SELECT log_id, submitted_at, coalesce(COLUMNS(* EXCLUDE (log_id, submitted_at)), '') FROM time_logs
),
counter_cells AS (
    UNPIVOT (SELECT log_id, COLUMNS('_min$') FROM text_logs) ON COLUMNS('_min$') INTO NAME counter VALUE cell
),
-- Every text that occurs in a typed column, read as a number, as a ratio and as a date.
spellings AS (
    SELECT unnest([effective_hours, final_hours, bonus, penalty, billing_hours, accuracy, start_date, end_date]) AS cell
    FROM text_versions
    UNION SELECT cell FROM counter_cells
    UNION SELECT work_date FROM text_logs
),
readings AS MATERIALIZED (
    SELECT
        cell,
        [regexp_replace(c, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR c IN [cell, replace(cell, '%', '')]] AS bare,
        [
            CASE WHEN regexp_full_match(replace(c, ',', ''), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
                THEN try_cast(replace(c, ',', '') AS DOUBLE) END
            FOR c IN bare
        ] AS numbers,
        numbers[1] AS number,
        CASE WHEN NOT (contains(cell, '%') AND contains(cell, ',')) THEN numbers[2] END AS score,
        CASE WHEN score IS NOT NULL
            THEN printf('%.4f', least(greatest(if(score > 1, score / 100, score), 0), 1))::DOUBLE END AS ratio,
        CASE WHEN regexp_full_match(bare[1], '(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4})( \d\d?:\d\d:\d\d)?')
            THEN try_strptime(bare[1], ['%Y-%m-%d', '%m/%d/%Y', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S']) END AS moment,
        coalesce(number, 0) AS amount,
        if(isfinite(number), number, 0) AS finite
    FROM spellings
),
-- The measures are finite numbers; the struct "raw" holds them with their infinities.
sheet_versions AS (
    SELECT
        v.* EXCLUDE (industry) REPLACE (
            e.finite AS effective_hours, f.finite AS final_hours, b.finite AS bonus,
            p.finite AS penalty, h.finite AS billing_hours
        ),
        v.industry AS sheet_industry,
        {effective_hours: e.amount, final_hours: f.amount, bonus: b.amount, penalty: p.amount, billing_hours: h.amount} AS raw,
        a.ratio AS rating,
        upper(regexp_replace(resource_type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS resource_label,
        s.moment AS start_at,
        coalesce(t.moment, s.moment) AS end_at,
        CASE WHEN start_at <= end_at THEN start_at::DATE END AS first_day,
        first_day + (date_diff('second', start_at, end_at) // 86400)::INT AS last_day
    FROM text_versions v
    JOIN readings e ON e.cell = v.effective_hours
    JOIN readings f ON f.cell = v.final_hours
    JOIN readings b ON b.cell = v.bonus
    JOIN readings p ON p.cell = v.penalty
    JOIN readings h ON h.cell = v.billing_hours
    JOIN readings a ON a.cell = v.accuracy
    JOIN readings s ON s.cell = v.start_date
    JOIN readings t ON t.cell = v.end_date
),
version_days AS (
    SELECT version, row_id, first_day + unnest(range(last_day - first_day + 1))::INT AS day FROM sheet_versions
),
version_months AS (
    SELECT *, overlap_days / (last_day - first_day + 1) AS share
    FROM sheet_versions
    JOIN (
        SELECT version, row_id, strftime(day, '%Y-%m') AS report_month, count(*) AS overlap_days
        FROM version_days GROUP BY ALL
    ) USING (version, row_id)
),
sheet AS (SELECT * FROM sheet_versions WHERE version = 'before'),
sheet_days AS (SELECT * FROM sheet JOIN version_days USING (version, row_id)),
sheet_months AS (SELECT * FROM version_months WHERE version = 'before'),
dated_logs AS (
    SELECT
        log_id, submitted_at, batch, worker_id,
        coalesce(moment, submitted_at)::DATE AS work_day, strftime(work_day, '%Y-%m') AS work_month
    FROM text_logs JOIN readings ON cell = work_date
),
activities AS (
    SELECT dated_logs.*, counter[:-5] AS activity, finite AS minutes, amount AS raw_minutes
    FROM dated_logs JOIN counter_cells USING (log_id) JOIN readings USING (cell)
),
entries AS (
    SELECT
        log_id, submitted_at, batch, worker_id, work_day, work_month,
        sum(minutes) AS logged_min,
        sum(minutes) FILTER (activity IN ('annotation', 'qa')) AS core_min,
        sum(minutes) FILTER (activity NOT IN ('annotation', 'qa')) AS other_min,
        sum(raw_minutes) AS raw_logged_min,
        sum(raw_minutes) FILTER (activity IN ('annotation', 'qa')) AS raw_core_min,
        sum(raw_minutes) FILTER (activity NOT IN ('annotation', 'qa')) AS raw_other_min
    FROM activities GROUP BY ALL
),
-- Each entry's hours per activity, infinities included.
entry_hours AS (
    PIVOT (SELECT log_id, activity, raw_minutes FROM activities)
    ON activity IN (
        'annotation', 'qa', 'crosscheck', 'meeting', 'study', 'training',
        'support', 'documentation', 'demo', 'break', 'downtime', 'free'
    )
    USING sum(raw_minutes / 60) AS hours
),
answers AS (
    SELECT
        * EXCLUDE (body),
        CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS document,
        coalesce(json_type(document) = 'OBJECT' AND coalesce(json_type(document, '$.tasks'), 'NULL') IN ('ARRAY', 'NULL'), false)
            AS readable,
        if(readable, json_extract(document, '$.tasks[*]'), []) AS page_tasks
    FROM task_pages
),
listed AS (
    SELECT
        fetch_id, list_id, fetched_at, task_pos, task, task ->> 'id' AS task_id, coalesce(task ->> 'name', '') AS batch,
        [{id: f ->> 'id', value: f -> 'value'} FOR f IN json_extract(task, '$.custom_fields[*]')] AS fields
    FROM (SELECT *, unnest(page_tasks) AS task, generate_subscripts(page_tasks, 1)::INT - 1 AS task_pos FROM answers)
),
definitions AS (
    SELECT * FROM field_defs QUALIFY def_id = min(def_id) OVER (PARTITION BY field_id)
),
options AS (
    SELECT
        field_id, pos, o.id AS option_id,
        if(o.id IS NULL, o.name, first_value(o.name) OVER (PARTITION BY field_id, o.id ORDER BY pos DESC)) AS option_name
    FROM (
        SELECT field_id, unnest(type_config.options) AS o, generate_subscripts(type_config.options, 1)::INT - 1 AS pos
        FROM definitions
    )
),
-- The first custom field with each id, of listed tasks and of updates.
field_values AS (
    SELECT *, CASE
        WHEN value IS NULL OR json_type(value) = 'NULL' THEN 'null'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN regexp_full_match(json(value), '-?\d+') THEN 'integer'
        WHEN json_type(value) = 'DOUBLE' THEN 'float'
        ELSE lower(json_type(value)) END AS value_kind
    FROM (
        SELECT fetch_id, task_pos, unnest(fields, recursive := true), generate_subscripts(fields, 1) AS place FROM listed
        UNION ALL BY NAME
        SELECT
            update_id, unnest([{id: f.id, value: try_cast(f.value AS JSON)} FOR f IN custom_fields], recursive := true),
            generate_subscripts(custom_fields, 1) AS place
        FROM task_updates
    )
    QUALIFY row_number() OVER (PARTITION BY fetch_id, task_pos, update_id, id ORDER BY place) = 1
),
field_labels AS (
    SELECT DISTINCT fetch_id, task_pos, update_id, id AS field_id, value_kind, coalesce(
        CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN nullif(value ->> '$.name', '') END,
        by_id.option_name, by_place.option_name, 'Not Set'
    ) AS label
    FROM field_values
    LEFT JOIN options by_id
        ON by_id.field_id = id AND by_id.option_id = (value ->> if(value_kind = 'string', '$', '$.id'))
    LEFT JOIN options by_place
        ON by_place.field_id = id
        AND by_place.pos = CASE WHEN value_kind IN ('integer', 'boolean') THEN try_cast(value AS INT) END
),
tasks AS (
    SELECT listed.*, coalesce(value_kind, 'absent') AS value_kind, coalesce(label, 'Not Set') AS industry
    FROM listed LEFT JOIN (FROM field_labels WHERE field_id = 'cf_industry') USING (fetch_id, task_pos)
),
updates AS (
    SELECT DISTINCT
        update_id, task_id, updated_at, is_deleted, coalesce(task_name, '') AS batch, coalesce(label, 'Not Set') AS industry
    FROM task_updates LEFT JOIN (FROM field_labels WHERE field_id = 'cf_industry') USING (update_id)
),
-- Every batch of either sheet with the industry of the first task named like it.
batch_industries AS (
    SELECT batch, value_kind, coalesce(industry, 'Not Set') AS industry
    FROM (SELECT coalesce(batch, '') AS batch FROM assignments UNION SELECT batch FROM text_logs)
    LEFT JOIN tasks USING (batch)
    QUALIFY row_number() OVER (PARTITION BY batch ORDER BY fetch_id, task_pos) = 1
),
-- The rows of the two reports, before infinities are blanked.
counted AS (
    SELECT sheet.*, coalesce(industry, 'Not Set') AS industry FROM sheet LEFT JOIN tasks USING (batch)
),
project_rows AS (
    SELECT bookings.*, remote_hours, inhouse_hours, coalesce(COLUMNS(logged.* EXCLUDE (batch)), 0)
    FROM (
        SELECT
            batch, month_label, client_source, start_date, end_date, tool_type, industry, project, dl,
            sum(raw.effective_hours) AS effective_hours, sum(raw.bonus) AS bonus, sum(raw.penalty) AS penalty,
            sum(raw.final_hours) AS final_hours, avg(if(contains(accuracy, '%'), 0, coalesce(rating, 0))) AS accuracy,
            sum(raw.billing_hours) AS billing_hours
        FROM counted GROUP BY ALL
    ) bookings
    JOIN (
        SELECT
            batch, sum(if(resource_label = 'REMOTE', raw.final_hours, 0)) AS remote_hours,
            sum(if(resource_label = 'REMOTE', 0, raw.final_hours)) AS inhouse_hours
        FROM counted GROUP BY ALL
    ) USING (batch)
    LEFT JOIN (
        SELECT
            batch, sum(raw_logged_min) / 60 AS logged_hours, sum(raw_other_min) / 60 AS other_hours,
            sum(raw_core_min) / 60 AS core_hours
        FROM entries GROUP BY ALL
    ) logged USING (batch)
),
worker_month_versions AS (
    SELECT * FROM (
        SELECT
            version, report_month, start_at AS start_date, end_at AS end_date, batch, worker_id, worker_name, client_source,
            coalesce(industry, 'Not Set') AS industry, tool_type, project, upper(resource_type) AS resource_type,
            allocation, dl, pdl,
            sum(raw.effective_hours * share) AS effective_hours, sum(raw.final_hours * share) AS final_hours,
            sum(raw.bonus) AS bonus, sum(raw.penalty) AS penalty, avg(coalesce(rating, 0)) AS accuracy,
            sum(raw.billing_hours) AS billing_hours
        FROM version_months LEFT JOIN tasks USING (batch) GROUP BY ALL
    )
    LEFT JOIN (
        SELECT batch, worker_id, sum(COLUMNS('_hours$')), sum(raw_logged_min) / 60 AS logged_hours
        FROM entries JOIN entry_hours USING (log_id) GROUP BY ALL
    ) USING (batch, worker_id)
)
