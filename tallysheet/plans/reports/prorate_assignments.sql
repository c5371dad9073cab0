-- Each assignment's hours shared between the months of its period.
SELECT
    row_id, report_month, (report_month || '-01')::DATE AS month_start, last_day(month_start) AS month_end,
    overlap_days::INT AS overlap_days, (last_day - first_day + 1)::INT AS total_days, share AS month_share,
    if(isfinite(raw.effective_hours), effective_hours * share, NULL) AS effective_hours,
    if(isfinite(raw.final_hours), final_hours * share, NULL) AS final_hours
FROM sheet_months
