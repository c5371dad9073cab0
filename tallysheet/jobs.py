"""Registry of the jobs that run on a directory of source tables, keyed by name."""

from tallysheet.plans.analytics.assigned import (
    batch_month_hours,
    batch_turnaround,
    client_billing_trend,
    industry_month_cube,
    worker_month_ledger,
)
from tallysheet.plans.analytics.follow_ups import task_tree_hours
from tallysheet.plans.analytics.logged import (
    activity_mix,
    assigned_vs_logged,
    late_logged_hours,
    match_logs_to_assignments,
)
from tallysheet.plans.analytics.sketches import (
    approx_active_workers,
    approx_entry_quantiles,
    approx_heavy_batches,
)
from tallysheet.plans.changes.assignments import (
    merge_assignment_edits,
    month_restatements,
    refresh_worker_month_report,
)
from tallysheet.plans.changes.industries import (
    industry_history,
    log_hours_by_industry_as_of,
    upsert_industry_dimension,
)
from tallysheet.plans.changes.project import refresh_project_report
from tallysheet.plans.ingest.cleaning import clean_assignments, clean_time_logs
from tallysheet.plans.ingest.tabs import ingest_assignment_sheets, ingest_log_sheets
from tallysheet.plans.ingest.tasks import (
    decode_task_dropdowns,
    industry_dimension,
    ingest_dropdown_options,
    ingest_task_pages,
)
from tallysheet.plans.models.accuracy import adjusted_accuracy
from tallysheet.plans.models.assignments import (
    predict_assignment_hours,
    predict_low_accuracy,
)
from tallysheet.plans.models.forecast import forecast_industry_hours
from tallysheet.plans.models.industries import infer_missing_industry
from tallysheet.plans.models.recommendations import recommend_workers
from tallysheet.plans.models.segments import worker_activity_segments
from tallysheet.plans.quality.batches import (
    batch_name_suggestions,
    duplicate_task_inflation,
    unmapped_batches,
)
from tallysheet.plans.quality.cells import cell_quality_profile, validate_assignments
from tallysheet.plans.quality.inputs import (
    dropdown_field_audit,
    sheet_header_drift,
    task_listing_completeness,
)
from tallysheet.plans.quality.labels import month_label_drift, stale_industry_labels
from tallysheet.plans.quality.reconciliation import (
    logged_hours_reconciliation,
    report_reconciliation,
)
from tallysheet.plans.quality.rows import (
    final_hours_mismatches,
    log_outliers,
    overlong_work_days,
    repeated_assignments,
)
from tallysheet.plans.reports.exports import (
    export_project_sheet,
    export_worker_month_sheet,
    republish_empty_report,
)
from tallysheet.plans.reports.project import project_report
from tallysheet.plans.reports.publish import publish_reports
from tallysheet.plans.reports.summaries import (
    assignment_industry,
    hours_by_resource_type,
    log_hours_by_batch,
    log_hours_by_worker,
    prorate_assignments,
    work_type_pivot,
)
from tallysheet.plans.reports.worker_month import worker_month_report
from tallysheet.plans.workforce.calendars import (
    daily_staffing,
    missing_log_days,
    overlapping_assignments,
    worker_bench_gaps,
)
from tallysheet.plans.workforce.engagement import (
    worker_cohort_retention,
    worker_rolling_utilization,
)
from tallysheet.plans.workforce.people import (
    assigned_vs_logged_by_person,
    resolve_worker_identities,
    worker_directory,
)
from tallysheet.plans.workforce.pools import staffing_pools
from tallysheet.plans.workforce.scorecards import (
    lead_scorecard,
    top_workers_by_industry,
)
from tallysheet.streaming.budgets import stream_budget_alerts
from tallysheet.streaming.edits import stream_edited_month_hours
from tallysheet.streaming.intake import stream_log_dedup, stream_log_ingest
from tallysheet.streaming.sittings import stream_submission_sessions
from tallysheet.streaming.totals import (
    stream_daily_industry_hours,
    stream_downtime_windows,
    stream_worker_month_totals,
)

JOBS = {
    job.__name__: job
    for job in (
        export_project_sheet,
        export_worker_month_sheet,
        republish_empty_report,
        project_report,
        publish_reports,
        hours_by_resource_type,
        work_type_pivot,
        log_hours_by_batch,
        log_hours_by_worker,
        assignment_industry,
        prorate_assignments,
        worker_month_report,
        clean_assignments,
        clean_time_logs,
        ingest_assignment_sheets,
        ingest_log_sheets,
        ingest_task_pages,
        industry_dimension,
        ingest_dropdown_options,
        decode_task_dropdowns,
        duplicate_task_inflation,
        unmapped_batches,
        batch_name_suggestions,
        validate_assignments,
        cell_quality_profile,
        sheet_header_drift,
        task_listing_completeness,
        dropdown_field_audit,
        stale_industry_labels,
        month_label_drift,
        report_reconciliation,
        logged_hours_reconciliation,
        repeated_assignments,
        log_outliers,
        final_hours_mismatches,
        overlong_work_days,
        merge_assignment_edits,
        refresh_worker_month_report,
        refresh_project_report,
        month_restatements,
        upsert_industry_dimension,
        industry_history,
        log_hours_by_industry_as_of,
        batch_month_hours,
        worker_month_ledger,
        industry_month_cube,
        client_billing_trend,
        batch_turnaround,
        task_tree_hours,
        activity_mix,
        late_logged_hours,
        assigned_vs_logged,
        match_logs_to_assignments,
        approx_active_workers,
        approx_entry_quantiles,
        approx_heavy_batches,
        overlapping_assignments,
        daily_staffing,
        missing_log_days,
        worker_bench_gaps,
        worker_rolling_utilization,
        worker_cohort_retention,
        worker_directory,
        resolve_worker_identities,
        assigned_vs_logged_by_person,
        staffing_pools,
        lead_scorecard,
        top_workers_by_industry,
        adjusted_accuracy,
        predict_assignment_hours,
        predict_low_accuracy,
        forecast_industry_hours,
        infer_missing_industry,
        recommend_workers,
        worker_activity_segments,
        stream_budget_alerts,
        stream_edited_month_hours,
        stream_log_ingest,
        stream_log_dedup,
        stream_submission_sessions,
        stream_worker_month_totals,
        stream_daily_industry_hours,
        stream_downtime_windows,
    )
}
