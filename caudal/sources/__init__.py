"""Readers for the utility's source files, and result storage that never exposes partial writes."""
