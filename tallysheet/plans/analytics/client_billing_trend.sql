-- Billed and worked hours per client source and month.
WITH months AS (
    SELECT client_source, report_month, sum(billing_hours * share) AS billing_hours, sum(final_hours * share) AS final_hours
    FROM sheet_months GROUP BY ALL
)
SELECT
    m.*, if(m.final_hours > 1e-6, m.billing_hours / m.final_hours, NULL) AS billed_ratio,
    p.billing_hours AS previous_billing_hours,
    sum(m.billing_hours) OVER (PARTITION BY m.client_source, m.report_month[:4] ORDER BY m.report_month) AS year_billing_hours
FROM months m
LEFT JOIN months p
    ON p.client_source = m.client_source AND p.report_month = strftime((m.report_month || '-01')::DATE - 1, '%Y-%m')
