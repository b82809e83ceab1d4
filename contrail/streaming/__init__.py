"""Structured Streaming versions of the incremental jobs.

Streams read the Parquet landing folders with a file source, keep their progress in a
checkpoint folder (by default under the session's ``spark.checkpoint.dir``), and write
through sinks that stay exactly-once when a micro-batch is replayed after a restart.
"""
