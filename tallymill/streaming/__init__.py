"""Structured Streaming jobs that incrementally update result tables.

Each job takes a streaming DataFrame and a folder for its checkpoint and tables. When restarted
with the same folder, it resumes from the checkpoint. No job uses a watermark, so late data is
never dropped.
"""
