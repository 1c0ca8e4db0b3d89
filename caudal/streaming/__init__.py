"""Structured Streaming jobs over the raw landing layer.

Every job reads landed files with the file source (each file is offered
exactly once and the offsets are kept in a checkpoint) and writes with a sink
or a ``foreachBatch`` whose effect is idempotent, so a stop, a restart or a
replayed batch never loses or duplicates a file's effect.
"""
