"""Predefined queries over a dataset. Each takes ``(spark, dataset)`` and returns a DataFrame.

A dataset is a folder containing the tables described in the README. Queries that run a job write its output to a
new folder under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, the ``*_sql`` modules provide an
independent reference implementation that the tests compare against.
"""
