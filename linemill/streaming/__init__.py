"""Structured Streaming jobs.

Each job stores its tables and checkpoint under a single path. Restarting with the same path
resumes from the checkpoint with exactly-once semantics. Late rows are never dropped, so no
job uses a watermark.
"""
