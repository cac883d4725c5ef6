"""Batch jobs that connect plans to their input and output tables. All are safe to rerun."""
