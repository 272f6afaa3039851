"""Batch jobs.

Each job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output
also accept `output_dir`, which defaults to a path under the cluster's shared directory. Each module has
a companion `<module>_sql.py` with equivalent DuckDB queries for the results that SQL can express.
"""
