"""Reports and jobs.

Every report exists twice: as a function of DataFrames (composable, used by the
jobs) and as a function ``(spark, base)`` that reads the tables of the folder
``base`` and returns the report.
"""
