"""Structured Streaming over landing folders, with restartable, exactly-once outputs."""
