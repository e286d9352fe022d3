"""Batch jobs and reports.

Each module has two layers. Functions that take DataFrames or a ``Store`` implement the logic.
Functions that take ``(spark, data_dir)`` run it on a directory of input tables and return the
result; they never modify that directory, and any writes go to a new store of their own.

The ``.sql`` file named after such a function is its reference implementation in plain SQL.
"""
