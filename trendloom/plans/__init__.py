"""Batch jobs. Each takes a SparkSession and the source directory, and returns a DataFrame.

Jobs that persist data also take a ``warehouse`` directory. It defaults to a new directory under
``spark.checkpoint.dir``, which is suitable for trial runs.
"""
