import random
import re
from collections import Counter

from kestrel.llm import phrases
from tests.llm.made_up import LOWER

SCHEMA = "doc_id long, text string, lang string, unit string, n string"


def brute_force(rows, least, first):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least}
    covered = {(lang, w[i:j]) for (lang, w), a in frequent.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
               if j - i < len(w) and frequent[lang, w[i:j]] == a}
    found = {}
    for (lang, w), a in frequent.items():
        if len(w) > 1 and (lang, w) not in covered:
            cuts = [(counts[lang, w[:k]], counts[lang, w[k:]]) for k in range(1, len(w))]
            score, k = min((1000 * a * totals[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), *cuts[k]))
    return {(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for lang, ps in found.items()
            for rank, (score, a, p, l, r) in enumerate(sorted(ps)[:first], 1)}


def made_up_texts(n=150):
    rng = random.Random(1)
    words = ["New", "york", "été", "a\x00b", "the", "of", "city", "state", "x" * 300, "中文"]
    weights = [8, 8, 3, 2, 9, 7, 4, 4, 1, 2]
    rows = []
    for i in range(n):
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\r\n"]) for w in rng.choices(words, weights, k=rng.randint(1, 60)))
        rows.append((text + "in New York City today", rng.choice(["en", "de", None])))
    # A long text without a single mark, and rows without words.
    return rows + [(" ".join(rng.choices(words, weights, k=4000)), "en"), (None, "en"), ("", "fr"), (" .. ", None), rows[0], rows[0]]


def test_equals_brute_force(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, lang, "x", None) for i, (t, lang) in enumerate(rows)], SCHEMA)
    for least, first, block, numbered in ((10, 100_000, 1 << 20, 1 << 16), (10, 40, 700, 5)):
        monkeypatch.setattr(phrases, "NUMBERED", numbered)
        monkeypatch.setattr(phrases, "PART_WORDS", 16 * numbered)
        want = brute_force(rows, least, first)
        assert len(want) >= 80
        got = [tuple(r) for r in phrases.find_phrases(docs, least, 5, first, block).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_full_and_thin_tiles(spark, monkeypatch):
    import numpy as np
    monkeypatch.setattr(phrases, "FULL_TILE", 500)
    monkeypatch.setattr(phrases, "ROW_PAIRS", 100)
    rng = np.random.default_rng(1)
    known = object.__new__(phrases._Frequent)
    known.rank(np.unique(rng.integers(0, 1 << 63, 3000).astype(np.uint64))[::-1])
    # Common numbers fill the first tile; most others are in thin ones.
    i, j = (np.minimum(rng.exponential(300, 20_000).astype(int), 2999) for _ in range(2))
    tiles = [phrases._tiles(phrases._codes(i[a:a + 10_000], j[a:a + 10_000])) for a in (0, 10_000)]
    assert all(t["cells"].isna().any() and t["counts"].isna().any() for t in tiles)
    rows = [tuple(None if x is None else x for x in r) for t in tiles for r in t.astype(object).itertuples(index=False)]
    found = phrases._tile_sums(spark.createDataFrame(rows, "band int, first int, cells binary, counts binary"), 2, known, known).collect()
    want = Counter(zip(known.by_rank[i].astype(np.int64).tolist(), known.by_rank[j].astype(np.int64).tolist()))
    assert {(r.left, r.word): r.n for r in found} == {pair: n for pair, n in want.items() if n >= 2}


def test_empty_table(spark):
    assert phrases.find_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
