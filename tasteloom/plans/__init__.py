"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write data also take ``output``, which defaults to a new folder under the cluster's
``spark.checkpoint.dir``. A training job resumes when given the folder of an interrupted run.

Each ``*_sql`` module holds DuckDB SQL reference queries that the tests use to check the matching job module.
"""
