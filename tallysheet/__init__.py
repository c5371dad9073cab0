"""Timesheet reporting on Spark: builds hours reports from manually entered sheets and task tracker data."""

__version__ = "0.1.0"
