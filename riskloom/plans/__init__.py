"""Runnable batch jobs.

Each job takes a Spark session and an input directory, and returns its main result. Jobs that
write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The matching ``*_sql`` modules contain the equivalent DuckDB queries.
"""
