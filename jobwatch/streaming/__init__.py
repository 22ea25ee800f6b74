"""Structured Streaming jobs over run history arriving as files.

Every stream is a ``foreachBatch`` sink whose state lives in tables:
rows already seen, per-batch deltas, board versions.  Each batch writes
into folders named for its batch id with overwrite, so a batch replayed
after a failure replaces its own output instead of adding to it, and a
restart from the checkpoint resumes with the next unseen file.
"""
