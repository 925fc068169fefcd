"""Batch jobs and reports.

Each job is called as ``job(spark, source)``, where ``source`` is a snapshot directory or a ``Tables`` object;
other options are keyword arguments. Each ``x_sql`` module contains the DuckDB reference queries for the jobs in ``x``.
"""
