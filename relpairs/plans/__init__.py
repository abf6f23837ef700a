"""End-to-end jobs over a folder of input tables.

Each ``*_job(spark, data_dir, ...)`` function reads the Parquet tables it needs
from ``data_dir``, runs the work as Spark jobs and returns a DataFrame.  Jobs
that write outputs take an ``out_dir``; without one they write under the
session's shared checkpoint folder.
"""
