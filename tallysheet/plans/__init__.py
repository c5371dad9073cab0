"""Batch jobs.

Each job has a DataFrame transformation that holds the logic, and an entry point taking
``(spark, sf_dir)`` that applies it to the directory of source tables.
"""
