"""Batch jobs that write files.

Each job takes its inputs and output directories as arguments. Its ``(spark, data_dir)`` named query
runs it against a new output directory under ``spark.checkpoint.dir`` and returns the written data.
"""
