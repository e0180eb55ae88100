"""Near copies of documents, by MinHash signatures of smallest and largest values.

Each hash function gives a document two values, the smallest and the largest over its shingles, at the
cost of one. Two documents agree in either with their similarity as chance. Bands take values of
one kind, so each band uses every hash function once at most.

Documents with equal shingle sets form a class that is compared once. In each bucket of equal
bands all classes are first compared with one of them. That joins most of a large group of copies.
Only buckets whose classes are still in several groups are then compared in full, in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.jaccard import TILE_ROWS, _links, _tiles, banding
from kestrel.llm.words import EMPTY, mix, ngram_hashes, word_hashes
from kestrel.operators.components import connected_components
from kestrel.session import cut_lineage

# Words are parted by white space alone; 255 stands for the null character, which may be in a word.
_CODES = bytes(0 if b == 32 or 9 <= b <= 13 else 255 if b == 0 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _shingles(texts: pd.Series, n: int) -> Iterator[np.ndarray]:
    for words in word_hashes(texts, _CODES):
        yield np.unique(ngram_hashes(words, min(n, len(words)))) if len(words) else EMPTY


def _class_of(shingles: np.ndarray) -> int:
    """One hash of a whole set."""
    return int(mix(np.array([shingles.sum() ^ np.bitwise_xor.reduce(mix(shingles ^ np.uint64(3)))], np.uint64)).astype(np.int64)[0])


def _bands(shingles: np.ndarray, seeds: np.ndarray, rows: int) -> np.ndarray:
    """A hash for each band: the first half are of smallest values, the others of largest."""
    least, most = np.full(len(seeds), np.iinfo(np.uint64).max), np.zeros(len(seeds), np.uint64)
    for at in range(0, len(shingles), 2048):
        hashed = shingles[None, at:at + 2048] * seeds[:, None]
        hashed ^= hashed >> np.uint64(32)
        hashed *= np.uint64(0x9FB21C651E98DF25)
        np.minimum(least, hashed.min(1), out=least)
        np.maximum(most, hashed.max(1), out=most)
    values = np.concatenate([least, most]).reshape(-1, rows)
    out = np.arange(1, len(values) + 1, dtype=np.uint64)
    for column in values.T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out.astype(np.int64)


def _signed(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """(id, key, n_shingles, class, bands) of each document; one without words has no class."""
    seeds = mix(np.arange(1, bands * rows // 2 + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(len(s), _class_of(s), _bands(s, seeds, rows)) if len(s) else (0, None, []) for s in _shingles(batch["text"], n)]
            sizes, classes, signs = zip(*found) if found else ((), (), ())
            yield pd.DataFrame({"id": batch["id"].astype("Int64"), "key": batch["key"], "n_shingles": sizes,
                                "class": pd.array(classes, "Int64"), "bands": signs})

    return docs.mapInPandas(run, "id long, key long, n_shingles long, class long, bands array<long>")


def _close(percent: int):
    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        sets = ((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b))
        common = ((len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in sets)
        return pd.Series([100 * c >= percent * (both - c) for c, both in common], dtype=bool)

    return close


def _in_full(banded: DataFrame, buckets: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within the buckets of three classes or more that the first comparison left in several groups."""
    members = banded.join(buckets.where("size > 2"), "bucket").join(groups.select(F.col("id").alias("class"), "component"), "class")
    marks = [F.bit_xor(F.xxhash64(F.lit(k), "class")).alias(f"m{k}") for k in (1, 2)]
    parted = members.groupBy("bucket", "size").agg(F.min("component").alias("low"), F.max("component").alias("high"), *marks).where("low < high")
    # Buckets of the same classes are compared once.
    parted = parted.groupBy("size", "m1", "m2").agg(F.min("bucket").alias("bucket"))
    placed = (banded.join(parted.select("bucket", F.ceil(F.col("size") / TILE_ROWS).alias("blocks")), "bucket").join(sets, "class")
              .select(F.col("class").alias("id"), F.lit(1).alias("n_docs"), "grams", F.array().cast("array<long>").alias("buckets"), "bucket", "blocks"))
    return _links(_tiles(placed), percent / 100).select(F.col("id").alias("src"), F.col("least").alias("dst"))


def find_near_copies(docs: DataFrame, percent: int = 85, n: int = 3, recall: float = 0.9999) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id that links lead to from each document.

    Two documents are linked if their sets of ``n``-word shingles share at least ``percent`` percent of all
    shingles of both. Pairs just at that are found with probability ``recall``, closer ones more surely, and
    every link is confirmed on the full sets. A text of fewer than ``n`` words is one shingle; null
    texts and texts without words have none and no links. ``docs`` has integer ``doc_id`` and ``text``. Rows of
    one id are separate documents; those with a null id keep a null component if nothing else is in it.
    """
    bands, rows = banding(percent / 100, recall)
    bands += bands % 2
    read = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("doc_id", "text").alias("key"), "text")
    signed = cut_lineage(_signed(read, n, bands, rows))
    classes = cut_lineage(signed.where("class IS NOT NULL").groupBy("class").agg(
        F.min("id").alias("least"), F.min("key").alias("key"), F.min("n_shingles").alias("n"), F.min("bands").alias("bands")))
    banded = classes.select("class", "n", F.explode("bands").alias("bucket"))
    buckets = cut_lineage(banded.groupBy("bucket").agg(F.count("*").alias("size"), F.min(F.struct("class", "n")).alias("first")).where("size > 1"))
    met = cut_lineage(banded.join(buckets, "bucket").select("class", "n", "first").distinct())
    used = met.select("class").unionByName(met.select("first.class")).distinct().join(classes.select("class", "key"), "class")

    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([s.tobytes() for s in _shingles(texts, n)], dtype=object)

    sets = cut_lineage(read.join(used, "key").dropDuplicates(["class"]).select("class", F.pandas_udf(grams, "binary")("text").alias("grams")))
    sized = met.where((F.col("class") != F.col("first.class")) & (100 * F.least("n", "first.n") >= percent * F.greatest("n", "first.n")))
    pairs = sized.select("class", F.col("first.class").alias("other")).join(sets, "class").join(
        sets.select(F.col("class").alias("other"), F.col("grams").alias("other_grams")), "other")
    links = cut_lineage(pairs.where(_close(percent)("grams", "other_grams")).select(F.col("class").alias("src"), F.col("other").alias("dst")))
    ids = used.select(F.col("class").alias("id"))
    groups = cut_lineage(connected_components(ids, links))
    more = cut_lineage(_in_full(banded, buckets, groups, sets, percent))
    if not more.isEmpty():
        groups = connected_components(ids, more.unionByName(groups.select(F.col("id").alias("src"), F.col("component").alias("dst"))))
    found = classes.join(groups.select(F.col("id").alias("class"), "component"), "class", "left").select(
        "class", "least", F.coalesce("component", "class").alias("component"))
    least = found.groupBy("component").agg(F.min("least").alias("component_id"))
    by_class = found.join(least, "component").select("class", "component_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return signed.select("id", "n_shingles", "class").join(by_class, "class", "left").select(
        F.col("id").cast(kind).alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").cast(kind).alias("component_id"))
