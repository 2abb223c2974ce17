"""Readers and writers: the graph tables with declared schemas, and the report sinks."""
