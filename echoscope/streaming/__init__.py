"""Structured Streaming jobs over arriving graph files.

Every job reads a folder of arriving Parquet files with a declared schema, keeps its progress
and state in a checkpoint folder, and writes with an exactly-once sink: either the file sink
(append) or a ``foreachBatch`` writer that overwrites one partition per micro-batch id, so a
batch replayed after a failure replaces its own output instead of duplicating it.
"""
