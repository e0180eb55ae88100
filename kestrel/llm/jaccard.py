"""Link documents whose sets of word n-grams are similar, by MinHash banding.

Band and row counts follow from the similarity and the recall asked for. Documents with equal
n-gram sets form a class that is compared once. Classes that agree in a band meet in a bucket,
where their full n-gram sets are compared; buckets with the same members are compared once,
and large ones in tiles. What leaves a tile is a row for each member, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import EMPTY, mix, ngram_hashes, word_hashes
from kestrel.operators.components import connected_components
from kestrel.session import cut_lineage

MAX_HASHES = 128
TILE_ROWS = 1024  # classes of one bucket compared at once, on each side
NO_ID = -(1 << 63)  # stands for a null id


def banding(threshold: float, recall: float, hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective bands by which pairs at ``threshold`` meet with ``recall``."""
    best, rows = (1, 1), 1
    while threshold ** rows > 1 / hashes:  # beyond that more bands than hashes are needed
        bands = math.ceil(math.log(1 - recall) / math.log1p(-min(threshold ** rows, 1 - 1e-9)))
        if bands * rows <= hashes:
            best = (bands, rows)
        elif threshold == 1:
            break
        rows += 1
    return best


def _ngram_sets(texts: Iterator[str | None], n: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's n-grams; a shorter text is one n-gram, a text without words has none."""
    for words in word_hashes(texts):
        yield np.unique(ngram_hashes(words, min(n, len(words)))) if len(words) else EMPTY


def _class_of(grams: np.ndarray) -> int:
    """One hash of a whole set."""
    both = np.array([grams.sum() ^ np.bitwise_xor.reduce(mix(grams + np.uint64(1)))], np.uint64)
    return int(mix(both).astype(np.int64)[0])


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """(id, class, bands): a hash of each document's whole n-gram set, and one for each band."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    places = np.arange(1, bands + 1, dtype=np.uint64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole, found = [], []
            for grams in _ngram_sets(batch["text"], n):
                if not len(grams):
                    whole.append(None)
                    found.append([])
                    continue
                whole.append(_class_of(grams))
                least = np.full(bands * rows, np.iinfo(np.uint64).max)
                for at in range(0, len(grams), 2048):
                    np.minimum(least, _least_hashes(grams[at:at + 2048], seeds), out=least)
                found.append(_band_hashes(least.reshape(bands, rows), places).astype(np.int64))
            yield pd.DataFrame({"id": batch["id"], "class": pd.array(whole, "Int64"), "bands": found})

    return docs.mapInPandas(run, "id long, class long, bands array<long>")


def _least_hashes(grams: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The smallest value of each seeded hash function over ``grams``."""
    hashed = grams[None, :] * seeds[:, None]
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xC4CEB9FE1A85EC53)
    return hashed.min(1)


def _band_hashes(least: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One hash for each row of ``least`` and its place."""
    out = places.copy()
    for column in least.T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out


def _compare(members: pd.DataFrame, bucket: int, threshold: float) -> pd.DataFrame:
    """Links within one tile of a bucket: for each linked member the documents it is linked to,
    and the smallest id that its links lead to."""
    members = members.drop_duplicates("id").sort_values("id")
    sets = [np.frombuffer(g, np.uint64) for g in members["grams"]]
    sizes = np.array([len(s) for s in sets])
    of = np.repeat(np.arange(len(sets)), sizes)
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[gram] > 1
    gram = (np.cumsum(count > 1) - 1)[gram[shared]]
    common = _overlap(of[shared], gram, len(sets))
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
    # Members that also meet in a bucket of smaller number are compared there.
    other = [b[b < bucket] for b in members["buckets"]]
    met = np.repeat(np.arange(len(sets)), [len(b) for b in other])
    linked &= _overlap(met, np.unique(np.concatenate(other), return_inverse=True)[1], len(sets)) == 0
    sides = members["side"].to_numpy()
    linked &= (sides[:, None] != sides) | (sides[:, None] + sides == 0)
    np.fill_diagonal(linked, False)
    ids, docs = members["id"].to_numpy(), members["n_docs"].to_numpy()
    group = np.arange(len(ids))
    while True:  # the ids are sorted, so the smallest place is the smallest id
        least = np.where(linked, group, len(ids)).min(1, initial=len(ids))
        least = np.minimum(group, least)
        if (least == group).all():
            break
        group = least
    used = linked.any(1)
    return pd.DataFrame({"id": ids[used], "least": ids[group[used]], "n_links": (linked @ docs)[used]})


def _overlap(rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    """How many columns each two of ``n`` rows have in common; a row has a column once at most."""
    out = np.zeros((n, n), np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    width = 4096
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [first, first + width])
        part = np.zeros((n, int(columns[b - 1]) - first + 1 if b > a else 0), np.float32)
        part[rows[a:b], columns[a:b] - first] = 1
        out += part @ part.T
    return out


def _links(tiles: DataFrame, threshold: float) -> DataFrame:
    keys = ["bucket", "tile"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            cuts = np.flatnonzero((batch[keys] != batch[keys].shift()).any(axis=1).to_numpy())
            if held and len(cuts) and (batch[keys].iloc[0] == held[-1][keys].iloc[0]).all():
                cuts = cuts[1:]
            found = []
            for part in np.split(np.arange(len(batch)), cuts):
                if len(part) and part[0] in cuts and held:
                    found.append(_compare(pd.concat(held), held[0]["bucket"].iloc[0], threshold))
                    held = []
                if len(part):
                    held.append(batch.iloc[part])
            yield from found
        if held:
            yield _compare(pd.concat(held), held[0]["bucket"].iloc[0], threshold)

    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, "id long, least long, n_links long")


def _tiles(members: DataFrame) -> DataFrame:
    """Deal each bucket's members to tiles, so that every two of them meet in one.

    ``blocks`` is the bucket's number of blocks. A tile holds one block, or two different
    ones, of which only pairs across count (``side`` 1 and 2; 0 in a tile of one block).
    """
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return (members.withColumn("block", block).withColumn("other", other)
            .withColumn("tile", low * F.col("blocks") + high)
            .withColumn("side", F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)))


def link_similar(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.9999) -> DataFrame:
    """(doc_id, class_id, n_links): documents of similar texts, one row for each of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of ``n``-word runs is at
    least ``threshold``; pairs just at it are found with probability ``recall``, closer ones
    more surely. ``n_links`` counts a document's links, ``class_id`` is the smallest id that
    links lead to. A text of fewer than ``n`` words is one run; null texts and texts without
    words have no links. ``docs`` has integer ``doc_id`` and ``text``; rows with the same id are
    separate documents, those with a null one keep a null class if nothing else is in it.
    """
    bands, rows = banding(threshold, recall)
    read = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text")
    signed = cut_lineage(_signatures(read, n, bands, rows))
    classes = cut_lineage(signed.where("class IS NOT NULL").groupBy("class").agg(
        F.min("id").alias("id"), F.count("*").alias("n_docs"), F.min("bands").alias("bands")))
    banded = classes.select("class", "id", "n_docs", F.explode("bands").alias("bucket"))
    same: list[Column] = [F.bit_xor(F.xxhash64(F.lit(k), "class")).alias(f"m{k}") for k in (1, 2)]
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("size"), *same).where("size > 1")
    kept = buckets.groupBy("size", "m1", "m2").agg(F.min("bucket").alias("bucket")).select(
        "bucket", F.ceil(F.col("size") / TILE_ROWS).alias("blocks"))
    members = cut_lineage(banded.join(kept, "bucket").groupBy("class", "id", "n_docs").agg(
        F.collect_list(F.struct("bucket", "blocks")).alias("in")))

    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = list(_ngram_sets(texts, n))
            # Spark may run this before the join, so texts without words come here too.
            classes = pd.array([_class_of(g) if len(g) else None for g in sets], "Int64")
            yield pd.DataFrame({"class": classes, "grams": [g.tobytes() for g in sets]})

    found = read.join(members, "id").withColumn("set", F.pandas_udf(grams, "class long, grams binary")("text"))
    # Another document with the same id may be of another class.
    sets = found.where("set.class = class").select("class", "n_docs", "in", "set.grams")
    placed = sets.select(F.col("class").alias("id"), "n_docs", "grams", F.col("in.bucket").alias("buckets"), F.explode("in").alias("b"))
    links = cut_lineage(_links(_tiles(placed.select("id", "n_docs", "grams", "buckets", "b.bucket", "b.blocks")), threshold))
    return _labelled(docs, signed, classes, links)


def _labelled(docs: DataFrame, signed: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.select(F.col("id").alias("src"), F.col("least").alias("dst"))
    groups = connected_components(links.select("id"), edges).withColumnRenamed("id", "class")
    counts = links.groupBy(F.col("id").alias("class")).agg(F.sum("n_links").alias("n_links"))
    found = classes.select("class", "id", "n_docs").join(groups, "class", "left").join(counts, "class", "left")
    least = found.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("class_id"))
    by_class = found.join(least, "component", "left").select(
        "class", F.coalesce("class_id", "id").alias("class_id"), (F.col("n_docs") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    real = lambda c: F.nullif(c, F.lit(NO_ID)).cast(kind)
    return signed.select("id", "class").join(by_class, "class", "left").select(
        real(F.col("id")).alias("doc_id"), real(F.coalesce("class_id", "id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
