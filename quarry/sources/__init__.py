"""Readers and writers: typed table scans, CSV/JSON files, workbooks, JDBC."""
