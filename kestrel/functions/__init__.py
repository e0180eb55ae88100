"""Column expressions shared by the operators. All are built-in Spark SQL functions, so
they stay inside whole-stage code generation."""

from kestrel.functions.dates import month_start, next_day, parse_day, seconds_between, yyyy_mm
from kestrel.functions.hashing import unit_hash
from kestrel.functions.pairs import high_end, low_end

__all__ = ["month_start", "next_day", "parse_day", "seconds_between", "yyyy_mm", "unit_hash", "high_end", "low_end"]
