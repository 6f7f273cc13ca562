"""Incremental jobs on Structured Streaming: appended holdings and running inventory totals."""
