"""Structured Streaming jobs over the change feed.

Each job processes the available files and stops, or keeps running if ``every`` sets a trigger interval such
as ``"1 minute"``. Checkpoints are saved in the store, so a restarted job resumes where it left off.
"""
