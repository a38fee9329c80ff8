"""Structured Streaming jobs that incrementally update a stored table.

Each job is built from a stream and a table folder. Its named query takes ``(spark, data_dir)``,
backfills a new table by replaying a stored one through the job, and returns the result.
"""
