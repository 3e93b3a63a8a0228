"""Batch jobs, composed from sources and operators.

Functions that take ``(spark, data_dir)`` run a job with default settings on the warehouse tables in that directory.
Each job module's ``*_sql`` counterpart provides a DuckDB SQL reference implementation for the tests.
"""
