"""Find passages of benchmark items in documents, by winnowed fingerprints.

Of the hashes of ``GRAM`` words that start in any ``SPAN - GRAM + 1`` places in a row, the
smallest is kept as a fingerprint (Schleimer, Wilkerson and Aiken, 2003). Two texts that share
``SPAN`` words in a row thus share a fingerprint there. Fingerprints of documents and items are
joined, and each match is extended over the words on both sides that agree as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.words import ngram_hashes, word_hashes
from kestrel.session import cut_lineage

SPAN = 10
GRAM = 5
SIDE = SPAN - GRAM  # words that can extend a match on either side
FILTER_BITS = 1 << 24  # fixed size of the filter that documents' fingerprints pass first
BITMAP = 8 * 4096  # bits in one of Spark's bitmaps


def _winnowed(grams: np.ndarray) -> np.ndarray:
    """Places of the hashes that are the smallest of some window."""
    width = SPAN - GRAM + 1
    if len(grams) < width:
        return np.zeros(0, np.int64)
    smallest = sliding_window_view(grams, width).min(1)
    edge = np.zeros(width - 1, np.uint64)
    # A hash is the smallest of a window if it equals the largest of its windows' minima.
    return np.flatnonzero(grams == sliding_window_view(np.r_[edge, smallest, edge], width).max(1))


def _surroundings(words: np.ndarray, places: np.ndarray, outside: int) -> np.ndarray:
    """The words from ``SIDE`` before to ``SIDE`` after each gram; ``outside`` stands beyond the text."""
    edge = np.full(SIDE, outside, np.uint64)
    return sliding_window_view(np.r_[edge, words, edge], GRAM + 2 * SIDE)[places]


def _short_hashes(words: np.ndarray, size: int) -> np.ndarray:
    return ngram_hashes(words, size) + np.uint64(size)


def _item_prints(items: DataFrame) -> DataFrame:
    """(hash, item_id, size, around): fingerprints of items; of those under ``SPAN`` words one of the whole."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, words in zip(batch["item"].tolist(), word_hashes(batch["text"])):
                if 0 < len(words) < SPAN:
                    rows.append((_short_hashes(words, len(words)).astype(np.int64)[0], item, len(words), b""))
                elif len(words):
                    grams = ngram_hashes(words, GRAM)
                    at = _winnowed(grams)
                    rows += [(h, item, SPAN, a.tobytes()) for h, a in zip(grams[at].astype(np.int64), _surroundings(words, at, 1))]
            yield pd.DataFrame(rows, columns=["hash", "item", "size", "around"])

    kind = items.schema["item_id"].dataType
    read = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item"), "text")
    return (read.mapInPandas(run, "hash long, item string, size int, around binary").distinct()
            .select("hash", F.col("item").cast(kind).alias("item_id"), "size", "around"))


def _filter_of(prints: DataFrame) -> bytes:
    """A bitmap of the fingerprints' lowest bits. Its size is fixed, however many there are."""
    at = F.pmod("hash", F.lit(FILTER_BITS)) + 1
    maps = prints.groupBy(F.bitmap_bucket_number(at).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = bytearray(FILTER_BITS // 8)
    for row in maps.collect():
        out[(row.k - 1) * BITMAP // 8:row.k * BITMAP // 8] = row.bits
    return bytes(out)


def _document_prints(docs: DataFrame, bitmap: bytes, short: list[int]) -> DataFrame:
    """A row for each document, with ``n_words``, and one for each of its fingerprints that may be an item's."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.frombuffer(bitmap, np.uint8)
        passes = lambda h: bits[(h % np.uint64(FILTER_BITS)) >> np.uint64(3)] >> (h & np.uint64(7)).astype(np.uint8) & 1 != 0
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for doc, words in zip(batch["doc"].tolist(), word_hashes(batch["text"])):
                row += 1
                out.append((row, doc, len(words), None, None, None))
                grams = ngram_hashes(words, GRAM)
                at = _winnowed(grams)
                at = at[passes(grams[at])]
                if len(at):
                    out += [(row, None, None, h, p, a.tobytes()) for h, p, a in zip(
                        grams[at].astype(np.int64).tolist(), at.tolist(), _surroundings(words, at, 0))]
                for size in short:
                    hashes = _short_hashes(words, size)
                    at = np.flatnonzero(passes(hashes))
                    out += [(row, None, None, h, p, b"") for h, p in zip(hashes[at].astype(np.int64).tolist(), at.tolist())]
            yield pd.DataFrame(out, columns=["row", "doc", "n_words", "hash", "at", "around"], dtype=object)

    read = docs.select(F.col("doc_id").cast("string").alias("doc"), "text")
    return read.mapInPandas(run, "row long, doc string, n_words long, hash long, at long, around binary")


def _extended(matches: DataFrame) -> DataFrame:
    """(row, item_id, start, end) of the matches that reach an item's window."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = batch["size"].to_numpy() == SPAN
            before, after = np.zeros(len(batch), np.int64), batch["size"].to_numpy(np.int64)
            if whole.any():
                here, there = (np.frombuffer(b"".join(batch[c][whole]), np.uint64).reshape(-1, GRAM + 2 * SIDE) for c in ("around", "theirs"))
                same = here == there
                before[whole] = np.logical_and.accumulate(same[:, SIDE - 1::-1], 1).sum(1)
                after[whole] = np.logical_and.accumulate(same[:, SIDE:], 1).sum(1)
            start = batch["at"].to_numpy() - before
            found = batch[["row", "item"]].assign(start=start, end=batch["at"].to_numpy() + after)
            yield found[before + after >= batch["size"].to_numpy()]

    return matches.mapInPandas(run, "row long, item string, start long, end long")


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, spans, item_ids): where documents repeat benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. A document repeats an item where it has ``SPAN`` words of it in a row, or all
    words of a shorter item. ``spans`` lists the maximal runs of such words as first word and
    end (exclusive), in order; ``item_ids`` the items, each once. Both are empty for clean
    documents. Null and empty texts have no words; items without an id are left out; repeated
    rows of ``docs`` each give a row.
    """
    prints = cut_lineage(_item_prints(items))
    short = [r.size for r in prints.where(F.col("size") < SPAN).select(F.col("size").alias("size")).distinct().collect()]
    scanned = cut_lineage(_document_prints(docs, _filter_of(prints), sorted(short)))
    theirs = prints.select("hash", F.col("item_id").cast("string").alias("item"), "size", F.col("around").alias("theirs"))
    found = _extended(scanned.where("hash IS NOT NULL").select("row", "hash", "at", "around").join(theirs, "hash"))
    places = found.groupBy("row", "start", "end").agg(F.collect_set("item").alias("items"))
    so_far = Window.partitionBy("row").orderBy("start", "end")
    runs = (places.withColumn("reached", F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("run", F.sum(F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)).over(so_far))
            .groupBy("row", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("items").alias("items")))
    by_doc = runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
                                     F.array_distinct(F.flatten(F.flatten(F.collect_list("items")))).alias("items"))
    doc_kind, item_kind = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    return scanned.where("hash IS NULL").join(by_doc, "row", "left").select(
        F.col("doc").cast(doc_kind).alias("doc_id"), "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).cast(f"array<{item_kind}>").alias("item_ids"))
