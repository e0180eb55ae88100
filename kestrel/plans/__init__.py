"""Whole jobs: each reads Parquet tables from a source folder, runs the operators, writes
its side tables under the session's output root and returns its main result."""
