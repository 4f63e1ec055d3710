"""Batch jobs, organized into one package per domain.

Each job takes a SparkSession and a source (a directory of tables or an open ``Books`` instance)
and returns a DataFrame. Jobs that write tables also take a ``target`` directory, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""
