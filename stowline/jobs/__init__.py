"""Batch jobs that write tables. Each is safe to rerun after an interruption.

A job takes ``(spark, source, output)``, writes under ``output`` and returns the written data. If
``output`` is omitted, it writes to a new directory on the cluster's shared scratch storage.
"""
