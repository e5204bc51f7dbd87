"""Batch jobs.

Every job takes a SparkSession and the directory of its input tables and returns its main result.
Jobs that publish tables also take ``target``, the output directory, which defaults to a new
directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB SQL queries. The tests compare the results of both.
"""
