"""Read and write the task tracker's saved JSON responses: task pages and custom field definitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.schema import TYPE_CONFIG

PAGE_SIZE = 100

# Gzip is not splittable, so keep files small to allow parallel reads.
_PAGES_PER_FILE = 100
_TASK_STRING_FIELDS = ("id", "name", "parent", "status", "date_created")
_PAGE_SCHEMA = f"""struct<last_page: boolean, tasks: array<struct<
    {", ".join(f"{name}: string" for name in _TASK_STRING_FIELDS)},
    archived: boolean, custom_fields: array<struct<id: string, value: variant>>>>>"""
_FIELD_DOCUMENT_SCHEMA = f"struct<fields: array<struct<id: string, type: string, type_config: {TYPE_CONFIG}>>>"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate JSON keys, keeping the last value.

    Duplicate keys are valid JSON, but Spark rejects the whole document by default and has no per-read option.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def _parse_json_body(df: DataFrame, body: Column, schema: str) -> DataFrame:
    """Add a ``document`` column with the parsed body, or null unless it is one complete object matching ``schema``.

    Spark returns partial results for malformed JSON and ignores anything after the first value. To detect both,
    the body is wrapped in an envelope whose trailing sentinel key is only reached if the body terminates correctly.
    """
    allow_duplicate_json_keys(df.sparkSession)
    envelope = F.concat(F.lit('{"values":['), body, F.lit('],"closed":true}'))
    parsed = F.from_json(
        envelope,
        f"values array<{schema}>, closed boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (
        F.col("document.closed")
        & F.col("document.corrupt").isNull()
        & (F.size("document.values") == 1)
    )
    return df.withColumn("document", parsed).withColumn(
        "document", F.when(is_valid, F.get("document.values", 0))
    )


def _nullify_mistyped_page(page: Column) -> Column:
    """Return the page text, or null if any task has a non-string, non-null value in a string field.

    Spark would silently coerce such values to strings. A regex pre-check limits the extra parse to candidate pages.
    """
    field_names = (*_TASK_STRING_FIELDS, "description")
    maybe_mistyped = page.rlike(rf'"(?:{"|".join(field_names)})"\s*+:\s*+[^"n]')
    tasks = F.from_json(
        page,
        f"tasks array<struct<{', '.join(f'{name}: variant' for name in field_names)}>>",
    )["tasks"]

    def is_mistyped(task: Column) -> Column:
        return F.greatest(
            *[
                ~F.schema_of_variant(task[name]).isin("STRING", "VOID")
                for name in field_names
            ]
        )

    return F.when(maybe_mistyped & F.exists(tasks, is_mistyped), None).otherwise(page)


def parse_pages(task_pages: DataFrame) -> DataFrame:
    """Add ``readable`` and ``tasks`` columns. Failed, truncated and malformed responses have null tasks."""
    body = F.when(F.col("http_status") == 200, _nullify_mistyped_page(F.col("body")))
    return (
        _parse_json_body(task_pages, body, _PAGE_SCHEMA)
        .withColumns(
            {
                "readable": F.col("document").isNotNull(),
                "tasks": F.col("document.tasks"),
            }
        )
        .drop("document")
    )


def explode_tasks(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per task, keeping the page columns. The task name becomes ``batch``."""
    page_columns = [
        name for name in pages.columns if name not in ("tasks", "body", "readable")
    ]
    # An inner explode would make Spark infer a filter that parses every body again.
    return (
        pages.select(
            *page_columns, F.posexplode_outer("tasks").alias("task_pos", "task")
        )
        .filter(F.col("task_pos").isNotNull())
        .select(
            *page_columns,
            "task_pos",
            F.col("task.id").alias("task_id"),
            F.coalesce("task.name", F.lit("")).alias("batch"),
            F.col("task.parent").alias("parent_id"),
            "task.status",
            "task.archived",
            "task.date_created",
            "task.custom_fields",
        )
    )


def _read_documents(
    spark: SparkSession, location: str, body: Column, schema: str, json_lines: bool
) -> DataFrame:
    raw_df = spark.read.text(location, wholetext=not json_lines).select(
        "value", "_metadata.file_path"
    )
    # Spark silently skips empty files, but here an empty file means a response was never saved.
    if not json_lines and raw_df.count() < max(len(raw_df.inputFiles()), 1):
        raise ValueError(f"{location} is empty or holds an empty file")
    parse_error = F.raise_error(
        F.concat(F.lit("unreadable tracker answer in "), "file_path")
    )
    return _parse_json_body(raw_df, body, schema).select(
        F.coalesce("document", parse_error).alias("document")
    )


def read_task_files(
    spark: SparkSession, location: str, json_lines: bool = False
) -> DataFrame:
    """Read tasks from pages saved one per file or one per line. A malformed page fails the read."""
    pages = _read_documents(
        spark,
        location,
        _nullify_mistyped_page(F.col("value")),
        _PAGE_SCHEMA,
        json_lines,
    )
    return explode_tasks(pages.select("document.tasks"))


def write_task_files(task_pages: DataFrame, location: str) -> None:
    """Write valid pages as gzipped JSON Lines. Raw newlines in valid JSON are whitespace, so are safe to replace."""
    body = F.when(F.col("readable"), F.array(F.regexp_replace("body", r"[\r\n]", " ")))
    lines = parse_pages(task_pages).select(F.explode(body))
    lines.write.option("maxRecordsPerFile", _PAGES_PER_FILE).text(
        location, compression="gzip"
    )


def read_field_file(spark: SparkSession, location: str) -> DataFrame:
    """Read field definitions from a ``{"fields": [...]}`` document. A malformed document fails the read."""
    return (
        _read_documents(
            spark, location, F.col("value"), _FIELD_DOCUMENT_SCHEMA, json_lines=False
        )
        .select(F.posexplode("document.fields").alias("def_id", "field"))
        .select(
            F.col("def_id").cast("long"),
            F.col("field.id").alias("field_id"),
            F.col("field.type").alias("field_type"),
            "field.type_config",
        )
    )


def write_field_file(field_defs: DataFrame, location: str) -> None:
    """Write field definitions as one tracker document. They are configuration and do not grow with the data."""
    field = F.struct(
        F.col("field_id").alias("id"), F.col("field_type").alias("type"), "type_config"
    )
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("def_id", field.alias("field")))
    )["field"]
    field_defs.agg(F.to_json(F.struct(sorted_fields.alias("fields")))).write.text(
        location
    )
