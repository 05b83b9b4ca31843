"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables described in :mod:`goose_egg.sources.inputs`. A query that
writes data runs its job in a new warehouse under ``spark.checkpoint.dir`` and returns the stored
output, so the inputs are never modified.

The ``*_sql`` modules provide reference implementations in plain DuckDB SQL. The tests compare the two.
"""
