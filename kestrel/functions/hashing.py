"""Seeded, order-independent pseudo-random numbers keyed by a row id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def unit_hash(key: Column | str, seed: str | int) -> Column:
    """u in [0, 1): the first 8 hex digits of md5('<seed>:<key>') as an unsigned integer / 2^32.

    It depends only on the seed and the key, never on row order or partitioning, so a
    split or sample is reproducible on any cluster and in any SQL engine with md5.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_TO_32)
