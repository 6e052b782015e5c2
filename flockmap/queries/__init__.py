"""Predefined jobs that run on a study's directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; see ``tables`` for the input tables.
Jobs that write files use a new directory under ``spark.checkpoint.dir``.
If a job can be expressed in SQL, its reference query is in the matching ``*_sql`` module.
"""
