"""Incremental hour, day, week, month and year aggregates of monitoring samples on Spark."""
