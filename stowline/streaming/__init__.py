"""Structured Streaming jobs that update tables incrementally.

Each job takes ``(spark, source, output, landing)``. It processes the Parquet files available in
``<landing>/<table>.parquet``, stops, and returns its stored result. Rerunning it with the same
``output`` resumes from the checkpoint. Without a ``landing`` folder, it replays the snapshot's
table as the stream.

Scans can arrive days late and must still be counted, so no watermark is used to drop data. The
history needed to process late rows is kept in stored tables, where it uses no executor memory.
"""
