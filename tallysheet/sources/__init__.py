"""Readers and writers for input tables, sheets, tracker API responses and materialized results."""
