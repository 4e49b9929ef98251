"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries start from the raw tables and use the default tariff and periods. Those that run a job use
a scratch warehouse under ``spark.checkpoint.dir``. To retain a job's tables, use other parameters
or clean only once, call the operators and jobs directly.

The ``sql`` directory holds equivalent DuckDB SQL for most queries, which tests use as a reference.
"""
