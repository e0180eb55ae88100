"""Correlation of every two series over the days that both have.

Each series is one row. Series are dealt to blocks, and every two blocks meet in one task, which compares
their series as arrays. So days are never joined row by row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import cut_lineage

BLOCK = 64  # series


def _aligned(series: pd.DataFrame) -> np.ndarray:
    """(series, day) with NaN where a series has no value; each is scaled by its largest value."""
    days = np.unique(np.concatenate(series["days"].to_list()))
    values = np.full((len(series), len(days)), np.nan)
    for row, at, of in zip(values, series["days"], series["values"]):
        row[np.searchsorted(days, at)] = of / (np.abs(of).max() or 1.0)
    return values


def _with_others(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days of a series with each other one, and the correlation over them; NaN if either is constant."""
    common = ~(np.isnan(one) | np.isnan(others))
    days = common.sum(1)
    apart, flat = [], np.zeros(len(others), bool)
    for x in (np.broadcast_to(one, others.shape), others):
        flat |= x.max(1, where=common, initial=-np.inf) == x.min(1, where=common, initial=np.inf)
        mean = x.sum(1, where=common) / np.maximum(days, 1)
        apart.append(np.where(common, x - mean[:, None], 0))
    a, b = apart
    spread = np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1))
    usable = ~flat & (spread > 0)
    return days, np.where(usable, np.clip((a * b).sum(1) / np.where(usable, spread, 1), -1, 1), np.nan)


def correlations(series: DataFrame, least_days: int) -> DataFrame:
    """(a, b, days, correlation): Pearson's correlation of every two names a < b with ``least_days`` common days.

    ``series`` has ``name``, ``day`` and a finite ``value``, one row for each name and day. The correlation
    is NULL if either series has one value only on the common days.
    """
    points = F.array_sort(F.collect_list(F.struct(F.unix_date("day").alias("day"), "value")))
    rows = cut_lineage(series.groupBy("name").agg(points.alias("p")).select("name", F.col("p.day").alias("days"), F.col("p.value").alias("values")))
    blocks = max(1, math.ceil(rows.count() / BLOCK))
    placed = rows.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks))).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tiles = placed.select("name", "days", "values", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def pairs(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("name", ignore_index=True)
        names, block, values = tile["name"].to_numpy(), tile["block"].to_numpy(), _aligned(tile)
        within = tile["low"][0] == tile["high"][0]
        found = []
        for i in range(len(names) - 1):
            later = np.arange(i + 1, len(names))
            later = later[within | (block[later] != block[i])]
            days, r = _with_others(values[i], values[later])
            enough = days >= least_days
            found += zip([names[i]] * enough.sum(), names[later][enough], days[enough], r[enough])
        return pd.DataFrame(found, columns=["a", "b", "days", "correlation"])

    found = tiles.groupBy("low", "high").applyInPandas(pairs, "a string, b string, days long, correlation double")
    return found.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))
