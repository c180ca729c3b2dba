"""Continuous versions of the stock-take jobs, on Spark Structured Streaming.

Count lines arrive as files in a landing folder.  Each job reads them as a
stream, checkpoints its progress (and state) so a stopped job resumes where
it left off, and writes to sinks that a replayed batch cannot double: the
file sink's commit log, or an overwrite of a table keyed by batch id or of
a complete result.
"""
