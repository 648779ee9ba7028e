"""Predefined queries over a directory of tables. Each takes ``(spark, sf_dir)`` and returns a DataFrame.

``sf_dir`` contains one Parquet file or directory per table, named ``<table>.parquet``. Queries that run a full job
publish to the session's shared directory and return the published output. Each module has a companion ``*_sql`` module
with equivalent DuckDB SQL where possible, and the tests compare the two.
"""
