"""Orientation of undirected pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def low_end(a: str, b: str) -> Column:
    """The smaller of two ends, so an undirected pair has one spelling."""
    return F.least(F.col(a), F.col(b))


def high_end(a: str, b: str) -> Column:
    """The larger of two ends."""
    return F.greatest(F.col(a), F.col(b))
