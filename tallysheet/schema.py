"""Column names, sheet headers and declared schemas of the source tables."""

NOT_SET = "Not Set"
INDUSTRY_FIELD = "cf_industry"
MINUTES_PER_DAY = 1440

# Maps each column name to its header in the assignments sheet.
ASSIGNMENT_HEADERS = {
    "batch": "Project Batch",
    "month_label": "Month",
    "client_source": "Client Source",
    "start_date": "START DATE",
    "end_date": "COMPLETION DATE",
    "tool_type": "Tool TYPE (POLYGON, POLYLINE ETC)",
    "industry": "Industry Type",
    "project": "Project",
    "dl": "DL",
    "pdl": "PDL",
    "worker_id": "Worker ID",
    "worker_name": "Full Name",
    "resource_type": "Resource Type",
    "allocation": "Resource Allocation",
    "work_type": "Type",
    "effective_hours": "Effective Work Hour",
    "final_hours": "Final Working Hour",
    "bonus": "Bonus",
    "penalty": "Penalty",
    "billing_hours": "Client Billing Hours",
    "accuracy": "Accuracy",
}

# Maps each column name to its header (the question text) in the daily time log form.
LOG_HEADERS = {
    "batch": "Project you worked on",
    "worker_id": "Your Worker ID",
    "annotation_min": "Annotation Time (Minutes)",
    "qa_min": "QA Time (Minutes)",
    "crosscheck_min": "Crosscheck Time (Minutes)",
    "meeting_min": "Meeting Time (Minutes)",
    "study_min": "Project Study (Minutes)",
    "training_min": "Resource Training (Minutes)",
    "support_min": "Q&A Group support (Minutes)",
    "documentation_min": "Documentation (Minutes)",
    "demo_min": "Demo (Minutes)",
    "break_min": "Break Time (Minutes)",
    "downtime_min": "Server Downtime (Minutes)",
    "free_min": "Free time (Minutes)",
}

# Default values for columns whose header is missing from the sheet.
ASSIGNMENT_CELL_DEFAULT = ""
LOG_CELL_DEFAULT = "0"

SHEET_COLUMNS = tuple(ASSIGNMENT_HEADERS)
ASSIGNMENT_COLUMNS = (*SHEET_COLUMNS, "notes")
MEASURES = ("effective_hours", "final_hours", "bonus", "penalty", "billing_hours")
WORKED_HOUR_COLUMNS = ("effective_hours", "final_hours")

MINUTE_COLUMNS = tuple(name for name in LOG_HEADERS if name.endswith("_min"))
CORE_MINUTE_COLUMNS = ("annotation_min", "qa_min")
OTHER_MINUTE_COLUMNS = tuple(
    name for name in MINUTE_COLUMNS if name not in CORE_MINUTE_COLUMNS
)
ACTIVITIES = tuple(name.removesuffix("_min") for name in MINUTE_COLUMNS)


def _string_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


TYPE_CONFIG = "struct<options: array<struct<id: string, name: string, color: string>>>"

ASSIGNMENTS = f"row_id bigint, {_string_fields_ddl(*ASSIGNMENT_COLUMNS)}"
TIME_LOGS = f"log_id bigint, submitted_at timestamp_ntz, {_string_fields_ddl('work_date', *LOG_HEADERS, 'remarks')}"
SHEET_ROWS = "tab_id bigint, tab_kind string, line_no bigint, cells array<string>"
FIELD_DEFS = f"def_id bigint, {_string_fields_ddl('field_id', 'field_name', 'field_type')}, type_config {TYPE_CONFIG}"
TASK_PAGES = "fetch_id bigint, list_id bigint, page_no int, fetched_at timestamp_ntz, http_status int, body string"
ASSIGNMENT_EDITS = f"edit_id bigint, row_id bigint, edited_at timestamp_ntz, is_deleted boolean, {_string_fields_ddl(*ASSIGNMENT_COLUMNS)}"
TASK_UPDATES = (
    "update_id bigint, task_id string, updated_at timestamp_ntz, is_deleted boolean, task_name string, "
    "custom_fields array<struct<id: string, value: string>>"
)
