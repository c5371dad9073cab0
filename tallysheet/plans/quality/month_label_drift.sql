-- Each month's final hours by whether the rows' labels name that month.
WITH labels AS (
    SELECT
        report_month, final_hours * share AS hours,
        upper(regexp_replace(month_label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS label,
        regexp_extract(
            label, '^(?:([A-Z]+)\.?(?:[ ,/''-]*(\d{4}|\d\d))?|(\d\d?)[ ./-](\d{4})|(\d{4})[ ./-]([A-Z]+|\d\d?))$',
            ['m1', 'y1', 'm2', 'y2', 'y3', 'm3']
        ) AS p,
        month(try_strptime(regexp_replace(concat(p['m1'], p['m2'], p['m3']), '^SEPT$', 'SEP'), ['%B', '%b', '%m'])) AS named_month,
        named_month = if(ends_with(report_month[:4], concat(p['y1'], p['y2'], p['y3'])), report_month[6:]::INT, 0) AS fits
    FROM sheet_months
)
SELECT
    report_month, sum(hours) AS final_hours, sum(if(fits, hours, 0)) AS same_month_hours,
    sum(if(NOT fits, hours, 0)) AS other_month_hours, sum(if(fits IS NULL, hours, 0)) AS unlabelled_hours
FROM labels GROUP BY ALL
