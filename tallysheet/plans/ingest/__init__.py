"""Load raw sheet tabs and tracker responses into tables, and parse their cells into typed columns."""
