"""Readers and writers: declared-schema table scans, CSV staging, JDBC and
file-based serving tables."""
