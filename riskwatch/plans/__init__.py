"""Batch jobs and reports.

Each takes a SparkSession and ``source``, the input table directory, and returns a DataFrame. Jobs
that publish files also take ``output``, a workspace directory that defaults to a new directory
under ``spark.checkpoint.dir``.
"""
