"""Runnable jobs.

Each job takes a SparkSession and a `source` directory and returns a DataFrame. The source is either
a directory of census tables or a warehouse populated by `full_refresh`. Existing marts are reused
instead of rebuilt if they were built with the same settings. Jobs that write output take a `target`
warehouse, which defaults to a new warehouse under `spark.checkpoint.dir`.
"""
