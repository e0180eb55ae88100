"""Pack tokenized texts into sequences of a fixed length, by best fit and bin completion.

Texts are packed in groups of some thousand sequences, inside the task that tokenizes them.
They are dealt to groups by a hash, so that each group has about the whole table's mix of
lengths, however the table is stored, and texts that fill each other's sequences meet. What
a group wastes beyond a packing of everything comes from chance differences between these
mixes. Best fit decreasing gives a first packing. If that takes more sequences than the
tokens need, bin completion (Korf, 2003) looks for a better one: it fills one sequence at a
time around the longest text left, tries only fillings that no other dominates, and gives up
a branch when its waste rules out an improvement.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tokens import encoder

CAPACITY = 2048
GROUP_TOKENS = 8 << 20  # tokens packed at once, which bounds a task's memory
TASK_BYTES = 16 << 20  # text that a task gets at least, so that groups are of some size
MAX_RETURNS = 200  # branches given up before best fit stands
_END: list[int] = []  # no filling is left to try


def _best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Best fit decreasing: each item goes where it leaves the least room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        at = bisect_left(room, (n, -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        if left > n:
            insort(room, (left - n, b))
    return bins


class _Stock:
    """Items not yet packed: how many there are of each size, and which sums they can make."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        sizes, counts = np.unique(lengths, return_counts=True)
        self.sizes, self.counts = sizes.tolist(), counts.tolist()
        self._capacity = capacity
        self._sums = [1]

    def largest(self) -> int:
        return next(k for k in range(len(self.counts) - 1, -1, -1) if self.counts[k])

    def change(self, members: list[int], by: int) -> None:
        """Put back or take one item for each number of a size."""
        for k in members:
            fewest = min(self.counts[k], self.counts[k] + by)
            self.counts[k] += by
            if fewest < self._capacity // self.sizes[k]:
                del self._sums[k + 1:]

    def _makes(self, k: int, total: int) -> bool:
        """Whether items of the ``k`` smallest sizes can make ``total``."""
        for at in range(len(self._sums) - 1, k):
            bits, size = self._sums[at], self.sizes[at]  # bit n: they can make n
            for _ in range(min(self.counts[at], self._capacity // size)):
                more = bits | bits << size & (2 << self._capacity) - 1
                if more == bits:
                    break
                bits = more
            self._sums.append(bits)
        return bool(self._sums[k] >> total & 1)

    def _exactly(self, k: int, total: int) -> Iterator[list[int]]:
        """Sets from the ``k`` smallest sizes that make ``total``, larger members first."""
        if total == 0:
            yield []
            return
        k = min(k, bisect_right(self.sizes, total))
        while k and self._makes(k, total):
            k -= 1
            for n in range(min(self.counts[k], total // self.sizes[k]), 0, -1):
                if self._makes(k, total - n * self.sizes[k]):
                    for rest in self._exactly(k, total - n * self.sizes[k]):
                        yield [k] * n + rest

    def _dominated(self, members: list[int], room: int) -> bool:
        """Whether an item left over fits into ``room``, or does in place of a smaller member."""
        return any(self.counts[j] > members.count(j) for k in {-1, *members}
                   for j in range(k + 1, bisect_right(self.sizes, room + (self.sizes[k] if k >= 0 else 0))))

    def fillings(self, room: int, most_waste: int) -> Iterator[list[int] | None]:
        """Sets of any number of items that leave at most ``most_waste`` of ``room``, fullest first.

        None stands for a set that another dominates.
        """
        k = bisect_right(self.sizes, room)
        for total in range(room, max(room - most_waste, 0) - 1, -1):
            if self._makes(k, total):
                for members in self._exactly(k, total):
                    yield None if self._dominated(members, room - total) else members


def _bin_completion(lengths: np.ndarray, capacity: int, target: int) -> list[list[int]] | None:
    """A packing into at most ``target`` bins, or None if none is found before ``MAX_RETURNS``."""
    stock = _Stock(lengths, capacity)
    spare = target * capacity - int(lengths.sum())
    stack: list[tuple[Iterator[list[int] | None], int, int]] = []
    chosen: list[list[int]] = []
    packed, returns = 0, 0
    while packed < len(lengths):
        largest = stock.largest()
        stock.change([largest], -1)
        stack.append((stock.fillings(capacity - stock.sizes[largest], spare), largest, spare))
        while stack:
            options, largest, spare = stack[-1]
            if len(chosen) == len(stack):
                packed -= len(chosen[-1])
                stock.change(chosen.pop()[1:], 1)
            filling = next(options, _END)
            if filling is not None and filling is not _END:
                break
            returns += 1
            if returns > MAX_RETURNS:
                return None
            if filling is _END:
                stack.pop()
                stock.change([largest], 1)
        if not stack:
            return None
        stock.change(filling, -1)
        chosen.append([largest, *filling])
        packed += len(chosen[-1])
        spare -= capacity - sum(stock.sizes[k] for k in chosen[-1])
    by_size = np.split(np.argsort(lengths, kind="stable"), np.cumsum(np.unique(lengths, return_counts=True)[1])[:-1])
    items = [group.tolist() for group in by_size]
    return [[items[k].pop() for k in members] for members in chosen]


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> list[list[int]]:
    """Item numbers by bin, in as few bins of ``capacity`` as found. No item may be longer."""
    bins = _best_fit(lengths, capacity)
    fewest = -(-int(lengths.sum()) // capacity)
    while len(bins) > fewest and (better := _bin_completion(lengths, capacity, len(bins) - 1)):
        bins = better
    return bins


def _cut(ids: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Pieces of at most ``capacity`` tokens, of which only the first may be shorter."""
    first = len(ids) % capacity or capacity
    return np.split(ids, np.arange(first, len(ids), capacity)) if len(ids) > capacity else [ids]


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset): every text's place in the sequences.

    A text's tokens are followed by ``end_id``; a null text counts as empty and is that id
    alone. A text of more than ``capacity`` tokens is cut into pieces, numbered from 0.
    ``ids`` has the piece's token ids as little-endian 32-bit numbers. Each row of ``docs``
    is packed, repeated rows too; other columns are ignored. Sequences have no gaps.
    """
    text = F.coalesce("text", F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    tasks = max(1, size // TASK_BYTES)

    def pack(rows: list[tuple], task: int, group: int) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids"])
        found["sequence_id"] = np.int64(0)
        found["offset"] = np.int64(0)
        lengths = found["length"].to_numpy(np.int64)
        sequence, offset = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
        full = np.flatnonzero(lengths == capacity)
        partial = np.flatnonzero(lengths < capacity)
        bins = [partial[b] for b in pack_lengths(lengths[partial], capacity)]
        for number, members in enumerate(bins):
            sequence[members] = number
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        sequence[full] = len(bins) + np.arange(len(full))
        return found.assign(sequence_id=sequence + (np.int64(task) << 40) + (np.int64(group) << 24), offset=offset)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, group, rows, held = TaskContext.get().partitionId(), 0, [], 0
        encode = encoder(tokenizer_file).encode_all
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                for row, ids in zip(part["row"].tolist(), encode(part["text"].tolist())):
                    start = 0
                    for number, piece in enumerate(_cut(np.append(ids, np.uint32(end_id)), capacity)):
                        rows.append((row, number, start, len(piece), piece.astype("<u4").tobytes()))
                        start += len(piece)
                        held += len(piece)
                        if held >= GROUP_TOKENS:
                            yield pack(rows, task, group)
                            group, rows, held = group + 1, [], 0
        if rows:
            yield pack(rows, task, group)

    # Ids travel as text, which holds nulls and every number exactly. Sorted by the hash, a
    # task's groups are mixed as well, and the same when it runs again.
    kind = docs.schema["doc_id"].dataType
    place = F.xxhash64("row", "text")
    read = (docs.select(F.col("doc_id").cast("string").alias("row"), text.alias("text"))
            .repartition(tasks, place).sortWithinPartitions(place))
    packed = read.mapInPandas(run, "row string, piece int, start long, length long, ids binary, sequence_id long, offset long")
    return packed.select(F.col("row").cast(kind).alias("doc_id"), "piece", "start", "length", "ids", "sequence_id", "offset")
