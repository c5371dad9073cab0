"""Structured Streaming jobs that incrementally update tables from form entries and sheet edits.

Each job takes a streaming DataFrame and a directory, and returns a ``DataStreamWriter`` that can be started with
any trigger. The directory holds the job's tables and checkpoint, so a job restarted on it resumes
without losing or duplicating rows.

Entries can arrive weeks late and must not be dropped, so a watermark cannot be used to evict state.
State is instead stored in tables with about ``partition_rows`` rows per partition, and each micro-batch
reads and rewrites only the affected partitions. Spark's state store is used where the state is
bounded by the number of calendar periods.
"""
