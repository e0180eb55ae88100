"""Readers and writers: declared schemas, validation with quarantine, packed text forms,
JDBC, delimited text and partition-wise hand-off to external writers."""
