"""Reports and audits.

Each consists of a DataFrame transformation, followed by a named query that takes
``(spark, data_dir)`` and applies it to the Parquet tables in that directory.
"""
