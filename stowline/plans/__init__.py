"""Batch queries. Each takes ``(spark, source)`` and returns a DataFrame.

``source`` is a directory of Parquet tables or a ``Snapshot``, which also carries the business
rules. Functions that take only a snapshot are building blocks shared by the queries.
"""
