"""Whole jobs: each reads its input tables from a folder and returns a DataFrame.

Every job function takes ``(spark, tables)``, where ``tables`` is a folder
holding ``<name>.parquet`` line tables.  Jobs that also write their results
(result files, reports, quarantine tables) take the output folder explicitly.
"""
