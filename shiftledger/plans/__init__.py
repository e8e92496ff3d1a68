"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir`. To persist tables
across runs, call the underlying job with your own output directory.
"""
