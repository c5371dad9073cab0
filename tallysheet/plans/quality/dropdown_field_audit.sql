-- Each dropdown field's options, and the task values that they do not resolve.
SELECT
    field_id,
    CASE WHEN definition_count IS NULL THEN 'undefined' WHEN option_count > 0 THEN 'loaded' ELSE 'no_options' END AS status,
    coalesce(COLUMNS('_count$'), 0)
FROM (SELECT field_id FROM definitions WHERE field_type = 'drop_down' UNION SELECT 'cf_industry')
LEFT JOIN (SELECT field_id, count(*) AS definition_count FROM field_defs GROUP BY ALL) USING (field_id)
LEFT JOIN (SELECT field_id, count(DISTINCT option_id) AS option_count FROM options GROUP BY ALL) USING (field_id)
LEFT JOIN (
    SELECT field_id, count(*) AS value_count, count(*) FILTER (label = 'Not Set') AS unresolved_count
    FROM field_labels WHERE update_id IS NULL AND value_kind != 'null' GROUP BY ALL
) USING (field_id)
