"""Structured Streaming jobs over the activity log and landed log files.

Every job reads a file-stream source, keeps its progress in a checkpoint
folder, and writes through ``foreachBatch`` with an idempotent merge or a
batch-keyed write, so a stop and restart from the saved progress neither loses
nor repeats rows.
"""
