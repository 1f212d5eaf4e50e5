"""Predefined queries over a folder of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its output to
scratch space; call the job in ``plans`` or ``streaming`` directly to choose the output path. Each module has a
companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
