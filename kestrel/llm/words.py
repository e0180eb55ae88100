"""Words and n-grams of whole texts as 64-bit hashes.

A word is a run of ASCII letters and digits and of characters beyond ASCII; A-Z count as
a-z. Texts are scanned as byte arrays in blocks of about a megabyte, cut only between
words, so a very long text needs no more memory at once than a short one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

WORD = "0-9a-z\\x{80}-\\x{10FFFF}"  # the characters of a lower-cased word, for Java patterns

BLOCK = 1 << 20
_CODES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256))
_RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_RADIX, -1, 1 << 64)
EMPTY = np.zeros(0, np.uint64)


class Words(NamedTuple):
    """The words of one block: for each its text's row, and its first and last byte (exclusive)."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the words, or of the byte spans given instead."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return hash_spans(self.sums, starts, ends)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of freshly made 64-bit values, in place."""
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@lru_cache(maxsize=4)
def _powers_of(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    return _powers_of(base, 1 << max(21, (n - 1).bit_length()))[:n]


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(_RADIX, len(data) + 1)[:-1], out=sums[1:])
    return sums


def hash_spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans from ``starts`` to ``ends`` (exclusive)."""
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(sums))[starts])


def span_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes that start at each position, in order."""
    n = len(sums) - length
    return mix((sums[length:] - sums[:n]) * _powers(_INVERSE, n)) if n > 0 else EMPTY


def _pieces(codes: bytes, size: int) -> Iterator[bytes]:
    start = 0
    while len(codes) - start > size:
        end = codes.find(b"\0", start + size)
        if end < 0:
            break
        yield codes[start:end]
        start = end
    yield codes[start:] if start else codes


def _scan(parts: list[bytes], rows: list[int]) -> Words:
    data = np.frombuffer(b"\0".join(parts), np.uint8)
    edges = np.flatnonzero(np.diff(data != 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([len(p) + 1 for p in parts])
    counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
    return Words(np.repeat(rows, counts), starts, ends, byte_sums(data))


def word_blocks(texts: Iterable[str | None], size: int = BLOCK, codes: bytes = _CODES) -> Iterator[Words]:
    """The words of all texts in order, a block at a time. Nulls have none. ``codes`` has the value
    that stands for each byte, 0 for those between words."""
    parts, rows, held = [], [], 0
    for row, text in enumerate(texts):
        if not isinstance(text, str) or not text:
            continue
        for piece in _pieces(text.encode("utf-8", "surrogatepass").translate(codes), size):
            parts.append(piece)
            rows.append(row)
            held += len(piece) + 1
            if held >= size:
                yield _scan(parts, rows)
                parts, rows, held = [], [], 0
    if parts:
        yield _scan(parts, rows)


def word_hashes(texts: Iterable[str | None], codes: bytes = _CODES) -> list[np.ndarray]:
    """For each text the hashes of its words in order."""
    texts = list(texts)
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for block in word_blocks(texts, codes=codes):
        hashes = block.hashes()
        cuts = np.flatnonzero(np.diff(block.rows)) + 1
        for first, part in zip(block.rows[np.r_[0, cuts]] if len(hashes) else (), np.split(hashes, cuts)):
            found[first].append(part)
    return [EMPTY if not parts else parts[0] if len(parts) == 1 else np.concatenate(parts) for parts in found]


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each word, in order."""
    m = len(words) - n + 1
    if m <= 0:
        return EMPTY
    out = words[:m].copy()
    for i in range(1, n):
        out *= np.uint64(_RADIX)
        out += words[i:i + m]
    return mix(out)
