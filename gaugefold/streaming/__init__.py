"""Structured Streaming jobs that incrementally update tables from files in a landing folder.

Samples may arrive days late and clocks may be years ahead, so a watermark would drop rows, and
state without one would grow unbounded. These jobs therefore keep their state in the target table:
each micro-batch is reduced, merged with the matching stored rows, and committed together with its
batch ID, which makes replays idempotent. Only ``open_hours``, which intentionally drops late rows,
uses Spark's state store and a watermark.

The ``(spark, data_dir)`` functions replay stored tables through a job.
"""
