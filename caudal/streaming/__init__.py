"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive months late and must still be processed, so no job sets a watermark. Each job
stores its checkpoint and tables in one directory and resumes from it on restart. A job's `writer`
accepts streams of the tables listed in `FEEDS` from any source; the caller sets the trigger.
"""
