"""Token ids of whole texts by a byte-level BPE tokenizer file.

A text's words recur, so each block of texts is cut at single spaces, the ids of words met
before are looked up, and all is put together by array operations. The ids equal those of the
tokenizer file itself; texts that hold one of its special tokens go through it as they are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from kestrel.llm.words import byte_sums, hash_spans

BLOCK_CHARS = 1 << 20
SLOTS = 1 << 20  # words remembered
POOL_IDS = 16 << 20
_GAP = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")
# How the byte-level tokenizers of this family split a text before merging.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files write each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairEncoder:
    """Encodes texts as the tokenizer file at ``path`` does, without adding special tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            definition = json.load(f)
        self.whole = Tokenizer.from_file(path)
        self.special = [t["content"] for t in definition["added_tokens"]]
        letters = _byte_letters()
        added = set(self.special)
        ranks = {bytes(letters[c] for c in token): i for token, i in definition["model"]["vocab"].items() if token not in added}
        self.words = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)
        self._forget()

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        found: list[list[np.ndarray]] = [[] for _ in texts]
        rows, parts, held = [], [], 0
        for row, text in enumerate(texts):
            if any(s in text for s in self.special):
                found[row].append(np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32))
                continue
            for part in _parts(text):
                rows.append(row)
                parts.append(part)
                held += len(part)
                if held >= BLOCK_CHARS:
                    for r, ids in zip(rows, self._encode_block(parts)):
                        found[r].append(ids)
                    rows, parts, held = [], [], 0
        for r, ids in zip(rows, self._encode_block(parts)):
            found[r].append(ids)
        return [f[0] if len(f) == 1 else np.concatenate(f) for f in found]

    def _forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.places = np.zeros((SLOTS, 2), np.int64)  # where a known word's ids begin in the pool, and their number
        self.pool = np.zeros(0, np.uint32)

    def _encode_block(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of texts without special tokens. Their first and last words are encoded by themselves,
        as what stands at an end of a text may split differently from the same in its middle."""
        if not texts:
            return
        if len(self.pool) > POOL_IDS:
            self._forget()
        coded = [t.encode() for t in texts]
        raw = b"".join(coded)
        data = np.frombuffer(raw, np.uint8)
        ends = np.cumsum([0] + [len(c) for c in coded])
        cuts = np.sort(np.concatenate([_word_cuts(data), ends]))
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        starts, stops = cuts[:-1], cuts[1:]
        bounds = np.searchsorted(cuts, ends)
        outer = np.zeros(len(cuts), bool)
        outer[bounds] = outer[bounds - 1] = True
        outer = outer[:-1]
        keys = hash_spans(byte_sums(data), starts, stops)
        slots = (keys & np.uint64(SLOTS - 1)).astype(np.int64)
        places = self.places[slots]
        new = (self.keys[slots] != keys) & ~outer
        span = lambda which: zip(starts[which].tolist(), stops[which].tolist())
        fresh = np.array(self.words.encode_ordinary(b"".join([raw[a:b] for a, b in span(new)]).decode()), np.uint32)
        last = np.searchsorted(np.cumsum(self.lengths[fresh]), np.cumsum((stops - starts)[new])) + 1
        edges = [self.words.encode_ordinary(raw[a:b].decode()) for a, b in span(outer)]
        sizes = np.array([len(e) for e in edges], np.int64)
        places[new, 1] = np.diff(last, prepend=0)
        places[new, 0] = len(self.pool) + last - places[new, 1]
        places[outer, 1] = sizes
        places[outer, 0] = len(self.pool) + len(fresh) + np.cumsum(sizes) - sizes
        self.pool = np.concatenate([self.pool, fresh, np.array([i for e in edges for i in e], np.uint32)])
        self.keys[slots[new]] = keys[new]
        self.places[slots[new]] = places[new]
        after = np.cumsum(places[:, 1])
        ids = self.pool[np.repeat(places[:, 0] - after + places[:, 1], places[:, 1]) + np.arange(after[-1] if len(after) else 0)]
        yield from np.split(ids, np.r_[0, after][bounds[1:-1]])


def _word_cuts(data: np.ndarray) -> np.ndarray:
    """Places of single spaces between two characters that are surely not white space."""
    space = np.flatnonzero(data == 32)
    space = space[(space > 1) & (space < len(data) - 1)]
    before, second, after = data[space - 1], data[space - 2], data[space + 1]
    # White space beyond ASCII begins with these bytes, and its last byte but one is one of those.
    late = (before > 127) & np.isin(second, [0xC2, 0x9A, 0x80, 0x81])
    return space[(before > 32) & (after > 32) & ~late & ~np.isin(after, [0xC2, 0xE1, 0xE2, 0xE3])]


def _parts(text: str) -> Iterator[str]:
    """The text, a long one in parts that begin with a space between two letters."""
    start = 0
    while len(text) - start > BLOCK_CHARS and (gap := _GAP.search(text, start + BLOCK_CHARS)):
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:]


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a file, loaded once in each process."""
    return BytePairEncoder(path)
