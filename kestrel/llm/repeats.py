"""Remove passages that a document repeats from documents with smaller ids.

A passage is any ``LENGTH`` bytes in a row. Each is dealt to a task by the smallest hash of the
``GRAM`` bytes that start in it, so equal passages meet while neighbouring ones mostly travel
together, as one string. Only hashes that occur in several documents are followed up. Where
passages meet they are put in order as in a suffix array, by two-stage sorting (Itoh and
Tanaka, 1999), and equal ones are found by the common prefixes of neighbours.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import BLOCK, byte_sums, hash_spans, span_hashes

LENGTH = 50
GRAM = 18
WINDOW = LENGTH - GRAM + 1  # hashes in a passage; also the most passages in one string
GROUP_BYTES = 8 << 20  # text handled at once
STEP = BLOCK // 4  # passages hashed at once
SLICE = 1 << 14  # strings whose passages are marked at once
PARTS = 8  # parts of a bucket, by hash, that are sorted one after another
PLACE = np.uint64((1 << 21) - 1)  # low bits of a hash, which give way to its place in a block
LAST_ID = (1 << 63) - 1  # stands for a null id


class _Texts:
    """The texts of one group in the order of their ids, and the strings their passages form."""

    def __init__(self, docs: pd.DataFrame) -> None:
        docs = docs.sort_values(["id", "text"])
        self.ids = docs["id"].to_numpy(np.int64)
        self.hashes = docs["text_hash"].to_numpy(np.int64)
        coded = [t.encode("utf-8", "surrogatepass") for t in docs["text"]]
        self.data = np.frombuffer(b"".join(coded), np.uint8)
        self.ends = np.cumsum([len(c) for c in coded], dtype=np.int64)
        parts = [self._strings(at) for at in range(0, max(len(self.data) - LENGTH + 1, 0), STEP)]
        self.first, self.count, self.key, self.text = (
            np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.uint64 if k > 1 else np.int64) for k in range(4))
        self.doc = np.searchsorted(self.ends, self.first, "right")

    def _strings(self, at: int) -> tuple[np.ndarray, ...]:
        """(first passage, number of passages, hash they share, hash of the text) of each string."""
        part = self.data[at:at + STEP + LENGTH - 1]
        sums = byte_sums(part)
        least = (span_hashes(sums, GRAM) & ~PLACE) | np.arange(len(part) - GRAM + 1, dtype=np.uint64)
        width = 1
        while width < WINDOW:
            step = min(width, WINDOW - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        ends = self.ends[slice(*np.searchsorted(self.ends, [at, at + len(least) + LENGTH], "left"))] - at
        place = (least & PLACE).astype(np.int64)
        across = (ends[:, None] - np.arange(1, LENGTH)).ravel()
        place[across[(across >= 0) & (across < len(place))]] = -1
        first = np.flatnonzero(np.diff(place, prepend=-2))
        count = np.diff(first, append=len(place))
        inside = place[first] >= 0
        first, count = first[inside], count[inside]
        return first + at, count, least[first] & ~PLACE, hash_spans(sums, first, first + count + LENGTH - 1)


def _by_bucket(keys: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """Positions of ``keys`` by the task their hashes are dealt to."""
    bucket = ((keys >> np.uint64(21)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    return [(int(bucket[p[0]]), p) for p in np.split(order, cuts) if len(p)]


def _hashes_of(buckets: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Each group's hashes by bucket; the lowest bit tells whether several of its documents have it."""

    def run(group: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        texts = _Texts(docs)
        order = np.argsort(texts.key, kind="stable")
        keys, first = np.unique(texts.key[order], return_index=True)
        if len(keys):
            # The strings of one hash stand in the order of their documents.
            last = np.r_[first[1:], len(order)] - 1
            keys = keys | (texts.doc[order[first]] != texts.doc[order[last]]).astype(np.uint64)
        return pd.DataFrame([(b, group[0], keys[p].tobytes()) for b, p in _by_bucket(keys, buckets)], columns=["bucket", "group", "keys"])

    return run


def _shared_hashes(rows: pd.DataFrame) -> pd.DataFrame:
    """For each group those of its hashes that several documents have."""
    keys = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
    bare, count = np.unique(np.concatenate(keys) & ~np.uint64(1), return_counts=True)
    repeated = bare[count > 1]
    found = []
    for group, k in zip(rows["group"], keys):
        near = np.searchsorted(repeated, k & ~np.uint64(1))
        here = k & np.uint64(1) != 0
        if len(repeated):
            here |= repeated[np.minimum(near, len(repeated) - 1)] == k & ~np.uint64(1)
        if here.any():
            found.append((group, (k[here] & ~np.uint64(1)).tobytes()))
    return pd.DataFrame(found, columns=["group", "keys"])


def _strings_of(buckets: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Each group's different strings of shared hashes, with the smallest id that has them and their part of the bucket."""
    columns = ["bucket", "group", "numbers", "parts", "ids", "counts", "text"]

    def run(group: tuple, docs: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        if docs.empty or shared.empty:
            return pd.DataFrame([], columns=columns)
        texts = _Texts(docs)
        numbers = np.sort(np.unique(texts.text, return_index=True)[1])
        numbers = numbers[np.isin(texts.key[numbers], np.frombuffer(b"".join(shared["keys"]), np.uint64))]
        rows = []
        for bucket, p in _by_bucket(texts.key[numbers], buckets):
            n = numbers[p]
            text = texts.data[_ranges(texts.first[n], texts.count[n] + LENGTH - 1)]
            parts = ((texts.key[n] >> np.uint64(21)) // np.uint64(buckets) % np.uint64(PARTS)).astype(np.uint8)
            rows.append((bucket, group[0], n.tobytes(), parts.tobytes(), texts.ids[texts.doc[n]].tobytes(), texts.count[n].tobytes(), text.tobytes()))
        return pd.DataFrame(rows, columns=columns)

    return run


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one after another."""
    after = np.cumsum(sizes)
    return np.repeat(starts - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)


def sorted_passages(text: np.ndarray, starts: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Order of the ``LENGTH`` bytes from each of the ascending ``starts``, by two-stage sorting.

    ``follows`` tells which passages are followed by the next one, a byte later. A passage
    larger than its follower is not compared byte by byte: its place follows from its first
    byte and the follower's rank. This works upwards from the smallest first byte, and for
    runs of one byte from the shortest run.
    """
    view = sliding_window_view(text, LENGTH)
    strings = lambda which: np.ascontiguousarray(view[starts[which]]).view(f"S{LENGTH}").ravel()
    change = np.flatnonzero(np.diff(text.astype(np.int16), append=-1))
    turn = change[np.searchsorted(change, starts)]  # last byte of the run that a passage starts with
    run = turn - starts + 1
    later = text[np.minimum(turn + 1, len(text) - 1)]
    falls = (run < LENGTH) & (later < text[starts])
    direct = np.flatnonzero(~falls)
    direct = direct[np.argsort(strings(direct), kind="stable")]
    rank = np.empty(len(starts), np.int64)
    level = np.where(falls, run, LENGTH) + text[starts].astype(np.int64) * 2 * LENGTH
    by_level = np.argsort(level, kind="stable")
    direct = np.split(direct, np.searchsorted(text[starts[direct]], np.arange(1, 256)))
    placed, out = 0, []
    for members in np.split(by_level, np.flatnonzero(np.diff(level[by_level])) + 1):
        if not len(members):
            continue
        if falls[members[0]]:
            led, alone = members[follows[members]], members[~follows[members]]
            led = led[np.argsort(rank[led + 1], kind="stable")]
            if len(alone):
                alone = alone[np.argsort(strings(alone), kind="stable")]
                led = np.insert(led, np.searchsorted(strings(led), strings(alone)), alone)
            members = led
        else:
            members = direct[text[starts[members[0]]]]
        rank[members] = placed + np.arange(len(members))
        placed += len(members)
        out.append(members)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def _marks(text: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each of the strings in ``text`` a bit for each of its passages that a smaller id has too."""
    sizes = counts + LENGTH - 1
    starts = _ranges(np.cumsum(sizes) - sizes, counts)
    string = np.repeat(np.arange(len(counts)), counts)
    follows = np.diff(string, append=-1) == 0
    order = sorted_passages(text, starts, follows)
    view = sliding_window_view(text, LENGTH)
    equal = np.zeros(len(order), bool)  # whether the common prefix with the one before is whole
    for at in range(1, len(order), BLOCK // 16):
        here = order[at - 1:at + BLOCK // 16]
        passages = view[starts[here]]
        equal[at:at + BLOCK // 16] = (passages[1:] == passages[:-1]).all(1)
    heads = np.flatnonzero(~equal)
    smallest = np.minimum.reduceat(ids[string[order]], heads)
    repeats = np.zeros(len(order), bool)
    repeats[order] = np.repeat(smallest, np.diff(heads, append=len(order))) < ids[string[order]]
    place = (starts - starts[np.searchsorted(string, string)]).astype(np.uint64)
    bits = np.zeros(len(counts), np.uint64)
    np.bitwise_or.at(bits, string[repeats], np.uint64(1) << place[repeats])
    return bits


def _repeated_passages(rows: pd.DataFrame) -> pd.DataFrame:
    """For each group its strings that repeat a smaller id: a bit for each passage that does.

    Equal passages share their hash, so the parts of a bucket can be sorted by themselves."""
    ids, counts, numbers = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("ids", "counts", "numbers"))
    parts = np.frombuffer(b"".join(rows["parts"]), np.uint8)
    text = np.frombuffer(b"".join(rows["text"]), np.uint8)
    sizes = counts + LENGTH - 1
    starts = np.cumsum(sizes) - sizes
    bits = np.zeros(len(counts), np.uint64)
    for part in np.unique(parts):
        here = np.flatnonzero(parts == part)
        bits[here] = _marks(text[_ranges(starts[here], sizes[here])], ids[here], counts[here])
    found = []
    cuts = np.cumsum([len(n) // 8 for n in rows["numbers"]])[:-1]
    for group, n, b in zip(rows["group"], np.split(numbers, cuts), np.split(bits, cuts)):
        if b.any():
            found.append((group, n[b > 0].tobytes(), b[b > 0].tobytes()))
    return pd.DataFrame(found, columns=["group", "numbers", "bits"])


def _without_repeats(group: tuple, docs: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
    columns = ["id", "text_hash", "n_bytes", "spans", "kept"]
    if docs.empty:
        return pd.DataFrame([], columns=columns)
    texts = _Texts(docs)
    _, first, same = np.unique(texts.text, return_index=True, return_inverse=True)
    bits = np.zeros(len(texts.text), np.uint64)
    bits[np.frombuffer(b"".join(repeated["numbers"]), np.int64)] = np.frombuffer(b"".join(repeated["bits"]), np.uint64)
    bits = bits[first][same]
    # A string that a smaller id in this group has too is repeated as a whole.
    bits[texts.ids[texts.doc[first[same]]] < texts.ids[texts.doc]] = np.uint64((1 << WINDOW) - 1)
    # How many more repeated passages cover a byte than the one before, from a slice of strings at a time.
    cover = np.zeros(len(texts.data) + 1, np.int8)
    some = np.flatnonzero(bits)
    for at in range(0, len(some), SLICE):
        part = some[at:at + SLICE]
        string, place = np.nonzero((bits[part][:, None] >> np.arange(WINDOW, dtype=np.uint64)) & np.uint64(1))
        inside = place < texts.count[part][string]
        starts = texts.first[part][string[inside]] + place[inside]
        cover[starts] += 1  # no passage is in two strings
        cover[starts + LENGTH] -= 1
    gone = np.cumsum(cover, dtype=np.int8, out=cover)[:-1] > 0
    rows = []
    for i, h, a, b in zip(texts.ids.tolist(), texts.hashes.tolist(), np.r_[0, texts.ends[:-1]].tolist(), texts.ends.tolist()):
        here = gone[a:b]
        edges = np.flatnonzero(np.diff(here, prepend=False, append=False)) if here.any() else np.zeros(0, np.int64)
        rows.append((i, h, b - a, [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()],
                     (texts.data[a:b][~here] if len(edges) else texts.data[a:b]).tobytes()))
    return pd.DataFrame(rows, columns=columns)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_bytes, spans, kept): what is left of each text without repeated passages.

    A byte goes if it is in a passage that also starts in a document with a smaller id.
    ``spans`` lists the runs of removed bytes as start and end (exclusive); ``kept`` has the
    remaining bytes, in which a character may be cut; ``text_hash`` is Spark's ``xxhash64`` of the
    text as it came, which tells rows of one id apart. Passages are judged on the texts as they
    came and never cross documents; repeats within a document, or between rows of the same id,
    stay. ``docs`` has integer ``doc_id`` and ``text``; a null text counts as empty, a null id
    as larger than all others. Every row gives one; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = max(1, -(-size // GROUP_BYTES))
    read = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("id"), text.alias("text"), F.xxhash64("text").alias("text_hash")).withColumn(
        "group", F.pmod(F.xxhash64("id", "text_hash"), F.lit(groups)))
    by_group = lambda df: df.groupBy("group")
    hashes = by_group(read).applyInPandas(_hashes_of(groups), "bucket long, group long, keys binary")
    shared = hashes.groupBy("bucket").applyInPandas(_shared_hashes, "group long, keys binary")
    strings = by_group(read).cogroup(by_group(shared)).applyInPandas(
        _strings_of(groups), "bucket long, group long, numbers binary, parts binary, ids binary, counts binary, text binary")
    repeated = strings.groupBy("bucket").applyInPandas(_repeated_passages, "group long, numbers binary, bits binary")
    found = by_group(read).cogroup(by_group(repeated)).applyInPandas(
        _without_repeats, "id long, text_hash long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return found.select(F.nullif("id", F.lit(LAST_ID)).cast(kind).alias("doc_id"), "text_hash", "n_bytes", "spans", "kept")
