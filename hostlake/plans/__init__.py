"""Batch jobs and reports.

Each provides a DataFrame transformation with configurable thresholds and a job entry point that takes
``(spark, tables_dir)``. Entry points that write output use a new working directory.
"""
