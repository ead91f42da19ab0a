"""Structured Streaming jobs over the staging folder and the scorers' feed.

Each job stores its checkpoint and output in the given folder. When restarted on the same folder,
it resumes from the checkpoint with exactly-once semantics. Watermarks are not used, because
corrections must be applied no matter how late they arrive.
"""
