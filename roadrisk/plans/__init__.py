"""Predefined queries over a directory of standard tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame; ``data_dir`` contains one
``<table>.parquet`` per entry in :data:`roadrisk.schemas.TABLE_SCHEMAS`. Queries that write, train or stream
use a new scratch directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules provide equivalent DuckDB SQL queries that the tests use as a reference.
"""
