"""Predefined analytical queries over a directory of input tables.

Each takes ``(spark, data_dir)``, uses the default settings and returns a DataFrame. Queries that
write files use a new workspace under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with the equivalent DuckDB SQL, and the tests compare their results.
"""
