import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kestrel.llm import packing, repeats
from kestrel.llm.decontaminate import find_benchmark_passages
from kestrel.llm.repeats import LENGTH, remove_repeats, sorted_passages
from kestrel.llm.tokens import encoder
from tests.llm.made_up import documents, empty, words


@pytest.fixture(scope="module")
def tokenizer_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_benchmark_passages_equal_brute_force(spark):
    docs = documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, " ".join(words(texts[0])[5:25])), (2, "One, TWO!"), (3, None), (4, ""), (5, texts[9]), (5, texts[13]), (6, "never seen here"), (None, texts[10])]
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if n and item else ():
            windows.setdefault(tuple(w[i:i + n]), set()).add(item)
    found = find_benchmark_passages(docs, spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, size string"))
    rows = found.collect()
    assert len(rows) == docs.count()
    for r in rows:
        w, hit, which = words(texts[r.doc_id]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    which |= windows[tuple(w[i:i + n])]
        assert r.n_words == len(w) and {i for s in r.spans for i in range(s.start, s.end)} == hit and set(r.item_ids) == which, r.doc_id
    none = spark.createDataFrame([], "item_id long, text string")
    assert {len(r.spans) for r in find_benchmark_passages(docs, none).collect()} == {0}
    assert find_benchmark_passages(empty(spark), none).collect() == []


def test_removed_repeats_equal_brute_force(spark):
    docs = documents(spark)
    rows = sorted(((r.doc_id if r.doc_id is not None else 1 << 62, (r.text or "").encode()) for r in docs.collect()))
    first, want = {}, []
    for i, b in rows:
        for p in range(len(b) - LENGTH + 1):
            first.setdefault(b[p:p + LENGTH], i)
    for i, b in rows:
        gone = {q for p in range(len(b) - LENGTH + 1) if first[b[p:p + LENGTH]] < i for q in range(p, p + LENGTH)}
        want.append((i, len(b), bytes(x for p, x in enumerate(b) if p not in gone)))
    got = remove_repeats(docs).collect()
    assert sorted((r.doc_id if r.doc_id is not None else 1 << 62, r.n_bytes, bytes(r.kept)) for r in got) == sorted(want)
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in got)
    assert any(r.spans for r in got) and remove_repeats(empty(spark)).collect() == []


def test_repeats_are_found_in_little_memory():
    # Made-up letters: the second group of documents copies the first.
    letters = np.random.default_rng(5).choice(list("abcdefgh "), (50, 20_000))
    docs = pd.DataFrame({"id": range(100), "text": ["".join(t) for t in letters] * 2, "text_hash": range(100)})
    groups = [docs[:50], docs[50:]]
    keys = pd.concat([repeats._hashes_of(1)((g,), d) for g, d in enumerate(groups)])
    strings = pd.concat([repeats._strings_of(1)((g,), d, keys) for g, d in enumerate(groups)])
    tracemalloc.start()
    found = repeats._repeated_passages(strings)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(found["group"]) == {1} and peak < 15 * sum(map(len, strings["text"]))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ab", min_size=LENGTH, max_size=90) | st.integers(LENGTH, 120).map(lambda n: "a" * n), min_size=1, max_size=5))
def test_two_stage_sorting_orders_passages(texts):
    text = np.frombuffer("".join(texts).encode(), np.uint8)
    starts, follows, at = [], [], 0
    for t in texts:
        n = len(t) - LENGTH + 1
        starts += range(at, at + n)
        follows += [True] * (n - 1) + [False]
        at += len(t)
    order = sorted_passages(text, np.array(starts), np.array(follows))
    passages = [bytes(text[starts[i]:starts[i] + LENGTH]) for i in order]
    assert sorted(order.tolist()) == list(range(len(starts))) and passages == sorted(passages)


def test_ids_equal_the_tokenizer_file(tokenizer_file):
    whole, rng = Tokenizer.from_file(tokenizer_file), np.random.default_rng(3)
    parts = [" ", "  ", "\n", "a", "é", " ", "　", "'s", "12", "!", "The", "\t", "<|endoftext|>", "中", "\U0001F600", "\r\n", " word"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 25))) for _ in range(3000)] + [" the long text" * 100_000]
    for text, ids in zip(texts, encoder(tokenizer_file).encode_all(texts)):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, text[:50]


def test_packed_ids_round_trip(spark, tokenizer_file):
    docs = documents(spark)
    rows = packing.pack_documents(docs, tokenizer_file, capacity=256).collect()
    whole = Tokenizer.from_file(tokenizer_file)
    want = sorted(whole.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect())
    texts, sequences = [], {}
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
        assert len(r.ids) == 4 * r.length and r.length <= 256 and (r.piece == 0 or r.length == 256)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id != 8:
            ids = np.frombuffer(r.ids, "<u4").tolist()
            texts.append(ids) if r.piece == 0 else texts[-1].extend(ids)
    assert all(t in want for t in texts) and sum(r.length for r in rows) == sum(map(len, want))
    for places in sequences.values():
        ends = [0] + [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1
    assert packing.pack_documents(empty(spark), tokenizer_file).collect() == []


def test_texts_stored_by_length_share_sequences(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "TASK_BYTES", 64 << 10)  # several groups
    lengths = [130 + i % 30 for i in range(600)] + [70 + i % 25 for i in range(600)]
    docs = spark.createDataFrame([(i, " a" * n) for i, n in enumerate(lengths)], "doc_id long, text string")
    rows = packing.pack_documents(docs, tokenizer_file, capacity=256).collect()
    assert sorted(r.length for r in rows) == sorted(n + 1 for n in lengths)
    assert len({r.sequence_id >> 40 for r in rows}) > 1
    # Each long text has room for one short one; packed apart they take 800 sequences.
    assert len({r.sequence_id for r in rows}) < 660


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60))
def test_bins_hold_every_item_once(lengths):
    lengths = np.array(lengths, np.int64)
    bins = packing.pack_lengths(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert all(lengths[b].sum() <= 100 for b in bins) and len(bins) <= len(packing._best_fit(lengths, 100))


def test_bin_completion_improves_on_best_fit():
    lengths = np.array([6, 5, 4, 3, 3, 3])  # best fit decreasing: 6+4, 5+3, 3+3 wastes; 12 a bin
    lengths = np.array([7, 5, 5, 4, 3, 3, 3])
    assert len(packing.pack_lengths(lengths, 10)) == 3


def test_sequences_of_six_texts_are_filled():
    rng, lengths = np.random.default_rng(1), []
    while len(lengths) < 600:  # six by six they fill 100 sequences exactly
        five = rng.integers(270, 416, 5)
        if 270 <= 2048 - five.sum() <= 415:
            lengths += [*five, 2048 - five.sum()]
    assert len(packing._best_fit(np.array(lengths), 2048)) > 104
    assert len(packing.pack_lengths(np.array(lengths), 2048)) <= 101
