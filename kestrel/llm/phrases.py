"""Phrases of two to five words that belong together more than chance would bring them.

Phrases are counted length by length. One of k words is a pair: its first k - 1 words, which are a
frequent phrase themselves, and its last word. The commonest phrases and words are numbered by
frequency, so most pairs fall into few tiles of a table of numbers by numbers. A tile is counted by direct
address. Where a task has few of its pairs, it sends them on as a sorted list of cells. Pairs without numbers
are dealt to parts by their hash, sent on as sorted lists too and counted part by part. Then the frequent pairs are ranked anew for the next length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import BLOCK, byte_sums, hash_spans, mix
from kestrel.operators.relational import top_k_per_group
from kestrel.session import cut_lineage

NUMBERED = 1 << 16  # phrases, and words, that get numbers; the others are counted by sorting
CELLS = 1 << 16  # of a tile, 256 numbers by 256
FULL_TILE = 2 * CELLS  # pairs from which a tile's cells are counted before it is sent on
BAND_BITS = 22  # of the cells of 64 neighbouring tiles; their thin ones travel and are counted together
ROW_PAIRS = 1 << 10  # of thin tiles; rows are small, as thousands of them reach a worker at once
ROW_CELLS = 1 << 12  # of a full one
HELD_PAIRS = 1 << 22  # pairs held at once, at 4 bytes each
HELD_OTHERS = 1 << 18  # pairs without numbers held at once
ROW_OTHERS = 1 << 8
PART_WORDS = 1 << 20  # words of the input for each part of the pairs without numbers
SLOT_BITS = 24  # frequent phrases are marked by so many bits of their hash
_RADIX = np.uint64(0x9E3779B97F4A7C15)

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# 0 stands between words, 254 between pieces, 255 for the null character, which may be in a word.
_GAP, _CUT = b"\x00", b"\xfe"
_CODES = bytes(0 if b in b" \t" else 254 if b in b".,;:!?\n\x0b\x0c\r" else 255 if b == 0 else b for b in range(256))


class _Words(NamedTuple):
    """The words of one block: a hash of language and word, the piece it stands in, its language and text."""

    hashes: np.ndarray
    pieces: np.ndarray
    langs: np.ndarray
    text: bytes
    starts: np.ndarray
    ends: np.ndarray


def _slices(codes: bytes, overlap: int, size: int) -> Iterator[tuple[int, int]]:
    """Parts of a text that end between words; each begins ``overlap`` words before the end of the one before."""
    start = 0
    while len(codes) - start > size:
        ends = [e for e in (codes.find(_GAP, start + size), codes.find(_CUT, start + size)) if e >= 0]
        if not ends:
            break
        yield start, min(ends)
        at, least = min(ends), start + 1
        for _ in range(overlap):
            at = start + len(codes[start:at].rstrip(_GAP + _CUT))
            at = max(codes.rfind(_GAP, start, at), codes.rfind(_CUT, start, at), start) + (at > start)
        start = max(at, least)
    yield start, len(codes)


def _scan(parts: list[tuple[int, bytes]], seeds: np.ndarray) -> _Words:
    text = _CUT.join(p for _, p in parts)
    # The byte between parts is in no text, so it also cuts after translation.
    data = np.frombuffer(text.translate(_CODES), np.uint8)
    edges = np.flatnonzero(np.diff((data != 0) & (data != 254), prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    counts = np.diff(np.searchsorted(starts, np.cumsum([len(p) + 1 for _, p in parts])), prepend=0)
    langs = np.repeat([lang for lang, _ in parts], counts)
    hashes = mix(hash_spans(byte_sums(data), starts, ends) ^ seeds[langs])
    return _Words(hashes, np.cumsum(data == 254)[starts], langs, text, starts, ends)


def _blocks(batch: pd.DataFrame, overlap: int, size: int) -> Iterator[tuple[_Words, list[str]]]:
    langs = sorted(set(batch["lang"]))
    seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in langs], np.uint64)
    parts, held = [], 0
    for lang, text in zip(batch["lang"].map(langs.index), batch["text"]):
        lower = text.encode("utf-8", "surrogatepass").translate(_LOWER)
        for start, end in _slices(lower.translate(_CODES), overlap, size):
            parts.append((lang, lower[start:end]))
            held += end - start + 1
            if held >= size:
                yield _scan(parts, seeds), langs
                parts, held = [], 0
    if parts:
        yield _scan(parts, seeds), langs


def _joined(left: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase, from those of all its words but the last, and of that."""
    return mix(left * _RADIX + word)


def _word_counts(docs: DataFrame, size: int) -> DataFrame:
    """(lang, unit, n, text) of every word; the row without ``unit`` counts all words of the language."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words, langs in _blocks(batch, 0, size):
                units, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
                text = [words.text[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                yield pd.DataFrame({"lang": [langs[i] for i in words.langs[first]], "unit": units.astype(np.int64), "n": counts, "text": text})
                total = np.bincount(words.langs, minlength=len(langs))
                yield pd.DataFrame({"lang": langs, "unit": pd.array([None] * len(langs), "Int64"), "n": total, "text": None})

    found = docs.mapInPandas(run, "lang string, unit long, n long, text string")
    return found.groupBy("lang", "unit", "text").agg(F.sum("n").alias("n"))


class _Frequent:
    """What tasks know of the frequent phrases of one length, in a few MB whatever their number."""

    def __init__(self, phrases: DataFrame) -> None:
        slot = F.shiftrightunsigned("unit", 64 - SLOT_BITS)
        marks = phrases.groupBy(F.shiftright(slot, 6).alias("at")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(unit, {64 - SLOT_BITS}) & 63 AS int))")).alias("bits")).collect()
        self.bits = np.zeros(1 << (SLOT_BITS - 6), np.int64)
        self.bits[[r["at"] for r in marks]] = [r["bits"] for r in marks]
        top = phrases.orderBy(F.desc("n"), "unit").limit(NUMBERED).select("unit").collect()
        self.rank(np.array([r["unit"] for r in top], np.int64).astype(np.uint64))

    def rank(self, by_rank: np.ndarray) -> None:
        self.by_rank, self.order = by_rank, np.argsort(by_rank)
        self.sorted = by_rank[self.order]

    def marked(self, units: np.ndarray) -> np.ndarray:
        """False only for phrases that are not frequent."""
        slots = (units >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        return (self.bits[slots >> 6] >> (slots & 63)) & 1 == 1

    def numbers(self, units: np.ndarray) -> np.ndarray:
        """The rank of each phrase from 0, or -1."""
        if not len(self.by_rank):
            return np.full(len(units), -1)
        place = np.minimum(np.searchsorted(self.sorted, units), len(self.sorted) - 1)
        return np.where(self.sorted[place] == units, self.order[place], -1)


def _codes(i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Pairs of numbers as 32 bits: the tile, then the cell in it."""
    i, j = i.astype(np.uint32), j.astype(np.uint32)
    return (i >> 8 << 24) | (j >> 8 << 16) | ((i & 255) << 8) | (j & 255)


def _tiles(codes: np.ndarray) -> pd.DataFrame:
    """(band, first, cells, counts): the pairs of thin tiles as sorted cells of their band, and of full ones the
    counts of all cells, from cell ``first`` of the band on."""
    codes = np.sort(codes)
    start = np.flatnonzero(np.diff(codes >> 16, prepend=~codes[:1] >> 16))
    tiles, size = codes[start] >> 16, np.diff(start, append=len(codes))
    rows: list[tuple] = []
    for tile, a, n in zip(*(x[size >= FULL_TILE].tolist() for x in (tiles, start, size))):
        counts = np.bincount(codes[a:a + n] & (CELLS - 1), minlength=CELLS).astype(np.uint32)
        band, first = divmod(tile << 16, 1 << BAND_BITS)
        rows += [(band, first + at, None, counts[at:at + ROW_CELLS].tobytes()) for at in range(0, CELLS, ROW_CELLS)]
    thin = codes[np.repeat(size < FULL_TILE, size)]
    bands, cells = thin >> BAND_BITS, thin & ((1 << BAND_BITS) - 1)
    cuts = np.flatnonzero(np.diff(bands)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(thin)]):
        rows += [(int(bands[a]), 0, cells[at:min(b, at + ROW_PAIRS)].tobytes(), None) for at in range(a, b, ROW_PAIRS)]
    return pd.DataFrame(rows, columns=["band", "first", "cells", "counts"])


def _tile_sums(tiles: DataFrame, least: int, lefts: _Frequent, words: _Frequent) -> DataFrame:
    """The pairs found ``least`` times. Each band is added up by direct address as its rows come in."""

    def frequent(band: int, sums: np.ndarray) -> pd.DataFrame:
        cells = np.flatnonzero(sums >= least)
        codes = cells + (band << BAND_BITS)
        left = lefts.by_rank[(codes >> 24 << 8) + (codes >> 8 & 255)]
        word = words.by_rank[((codes >> 16 & 255) << 8) + (codes & 255)]
        return pd.DataFrame({"unit": _joined(left, word).astype(np.int64), "left": left.astype(np.int64), "word": word.astype(np.int64), "n": sums[cells]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        band, sums = None, np.zeros(1 << BAND_BITS, np.int64)
        for batch in batches:
            for number, first, cells, counts in zip(batch["band"], batch["first"], batch["cells"], batch["counts"]):
                if number != band:
                    if band is not None:
                        yield frequent(band, sums)
                        sums[:] = 0
                    band = number
                if cells is not None:
                    np.add.at(sums, np.frombuffer(cells, np.uint32), 1)
                else:
                    sums[first:first + ROW_CELLS] += np.frombuffer(counts, np.uint32)
        if band is not None:
            yield frequent(band, sums)

    return tiles.repartition("band").sortWithinPartitions("band").mapInPandas(run, "unit long, left long, word long, n long")


_PAIR = np.dtype([("unit", np.uint64), ("left", np.uint64), ("word", np.uint64), ("n", np.int64)])


def _added(pairs: np.ndarray) -> np.ndarray:
    """Each pair once, sorted by its hash, with the sum of its counts."""
    pairs = pairs[np.argsort(pairs["unit"], kind="stable")]
    first = np.flatnonzero(np.diff(pairs["unit"], prepend=~pairs["unit"][:1]))
    once = pairs[first]
    once["n"] = np.add.reduceat(pairs["n"], first) if len(first) else 0
    return once


def _lists(left: np.ndarray, word: np.ndarray, bits: int) -> pd.DataFrame:
    """(part, pairs): sorted lists of pairs, dealt by the first ``bits`` bits of their hash."""
    pairs = np.empty(len(left), _PAIR)
    pairs["unit"], pairs["left"], pairs["word"], pairs["n"] = _joined(left, word), left, word, 1
    pairs = _added(pairs)
    parts = (pairs["unit"] >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(parts, prepend=-1))
    rows = [(parts[a], pairs[at:min(b, at + ROW_OTHERS)].tobytes())
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(pairs)]) for at in range(a, b, ROW_OTHERS)]
    return pd.DataFrame(rows, columns=["part", "pairs"])


def _list_sums(lists: DataFrame, least: int) -> DataFrame:
    """The pairs found ``least`` times. A part is added up as its lists come in, so a task holds one part's pairs."""

    def frequent(held: list[np.ndarray]) -> pd.DataFrame:
        sums = _added(np.concatenate(held))
        return pd.DataFrame(sums[sums["n"] >= least]).astype(np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, new = None, [], 0
        for batch in batches:
            for number, pairs in zip(batch["part"], batch["pairs"]):
                if number != part and held:
                    yield frequent(held)
                    held, new = [], 0
                part = number
                held.append(np.frombuffer(pairs, _PAIR))
                new += len(held[-1])
                if new >= max(HELD_OTHERS, len(held[0])):
                    held, new = [_added(np.concatenate(held))], 0
        if held:
            yield frequent(held)

    return lists.repartition("part").sortWithinPartitions("part").mapInPandas(run, "unit long, left long, word long, n long")


def _phrase_counts(docs: DataFrame, length: int, least: int, lefts: _Frequent, words: _Frequent, size: int, bits: int) -> DataFrame:
    """(unit, left, word, n) of phrases of ``length`` words that occur ``least`` times."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["band", "first", "cells", "counts", "part", "pairs"]
        codes, rest, held, held_rest = [], [], 0, 0
        for batch in batches:
            for block, _ in _blocks(batch, length - 1, size):
                parts = block.hashes
                for k in range(1, length - 1):
                    parts = _joined(parts[:-1], block.hashes[k:])
                if len(parts) < 2:
                    continue
                near = lefts.marked(parts)
                near = np.flatnonzero(near[:-1] & near[1:] & (block.pieces[:len(parts) - 1] == block.pieces[length - 1:]))
                left, word = parts[near], block.hashes[near + length - 1]
                i, j = lefts.numbers(left), words.numbers(word)
                other = (i < 0) | (j < 0)
                codes.append(_codes(i[~other], j[~other]))
                rest.append((left[other], word[other]))
                held, held_rest = held + len(codes[-1]), held_rest + len(rest[-1][0])
                if held >= HELD_PAIRS:
                    yield _tiles(np.concatenate(codes)).reindex(columns=columns)
                    codes, held = [], 0
                if held_rest >= HELD_OTHERS:
                    yield _lists(*map(np.concatenate, zip(*rest)), bits).reindex(columns=columns)
                    rest, held_rest = [], 0
        if held:
            yield _tiles(np.concatenate(codes)).reindex(columns=columns)
        if held_rest:
            yield _lists(*map(np.concatenate, zip(*rest)), bits).reindex(columns=columns)

    counts = cut_lineage(docs.mapInPandas(run, "band int, first int, cells binary, counts binary, part long, pairs binary"))
    lists = counts.where("part IS NOT NULL").select("part", "pairs")
    tiles = counts.where("band IS NOT NULL").select("band", "first", "cells", "counts")
    return _tile_sums(tiles, least, lefts, words).unionByName(_list_sums(lists, least))


def _frequent_phrases(docs: DataFrame, least: int, longest: int, size: int) -> tuple[DataFrame, DataFrame]:
    """(lang, words, n) of every phrase found ``least`` times, single words too; and (lang, n) of all words."""
    counts = cut_lineage(_word_counts(docs, size).where(F.col("unit").isNull() | (F.col("n") >= least)))
    single = counts.where("unit IS NOT NULL").select("lang", "unit", F.array("text").alias("words"), "n")
    words = parts = _Frequent(single)
    total = counts.where("unit IS NULL").agg(F.sum("n")).first()[0] or 0
    bits = (total // PART_WORDS).bit_length()
    found, level = single, single
    for length in range(2, longest + 1):
        if not len(parts.by_rank):
            break
        pairs = _phrase_counts(docs, length, least, parts, words, size, bits)
        level = cut_lineage(pairs.join(level.select("lang", F.col("unit").alias("left"), "words"), "left")
                            .join(single.select(F.col("unit").alias("word"), F.col("words").alias("last")), "word")
                            .select("lang", "unit", F.concat("words", "last").alias("words"), "n"))
        found = found.unionByName(level)
        parts = _Frequent(level)
    return found.drop("unit"), counts.where("unit IS NULL").select("lang", "n")


def find_phrases(docs: DataFrame, least: int = 100, longest: int = 5, first: int = 2000, block: int = BLOCK) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``first`` strongest phrases of each language.

    Words are parted by spaces and tabs; no phrase goes on over ``.,;:!?`` or a line end; A-Z count as a-z.
    A phrase has 2 to ``longest`` words and occurs ``a`` >= ``least`` times among the ``n`` words of its
    language. Cut in two parts that occur ``l`` and ``r`` times, it scores floor(1000 * a * n / (l * r)); the cut of the
    lowest score counts, of equal ones the earliest. Phrases that always stand within one longer
    phrase are left out. Ties go to the larger ``a``, then to the smaller phrase.
    ``docs`` has ``text`` and ``lang``; a null language is ``und``, a null text empty. Repeated rows count each time.
    """
    read = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found, totals = _frequent_phrases(read, least, longest, block)
    phrases = found.where(F.size("words") > 1).withColumnRenamed("n", "a")
    # Every frequent phrase within a longer one, but for single words.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: F.slice("words", i, k))))
    longer = phrases.where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("words"))
    covered = longer.groupBy("lang", "words").agg(F.max("a").alias("covered"))
    kept = phrases.join(covered, ["lang", "words"], "left").where("covered IS NULL OR covered < a").drop("covered")
    cuts = kept.join(totals, "lang").select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    for part, words in (("l", F.slice("words", F.lit(1), F.col("k"))), ("r", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))):
        cuts = cuts.withColumn("part", words).join(found.select("lang", F.col("words").alias("part"), F.col("n").alias(part)), ["lang", "part"]).drop("part")
    exact = lambda c: f"cast({c} AS decimal(17, 0))"
    score = F.expr(f"cast(({exact('a')} * {exact('n')} * 1000) div ({exact('l')} * {exact('r')}) AS bigint)")
    scored = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    named = scored.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = top_k_per_group(named, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], first)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
