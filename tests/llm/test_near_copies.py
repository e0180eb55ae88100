import random
import re

from kestrel.llm import near_copies
from tests.llm.made_up import LOWER, documents, empty, prose


def brute_force(rows):
    """(id, size of its set, smallest id that links lead to) of every row."""
    sets = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(LOWER))
        n = min(3, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    return sorted(((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group)), key=repr)


def found(docs):
    return sorted((tuple(r) for r in near_copies.find_near_copies(docs).collect()), key=repr)


def test_equals_brute_force(spark):
    docs = documents(spark)
    odd = spark.createDataFrame([(200, "One\x00two, three."), (201, "one\x00two,\x0bTHREE."), (202, "É b c d"), (203, "é b c d"), (204, " \t\r\n")],
                                "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True)
    want = brute_force(docs.collect())
    assert found(docs) == want and (201, 1, 200) in want and (203, 1, 203) in want


def test_a_large_group_of_near_copies(spark, monkeypatch):
    """Copies with a few words changed: many are linked only through others."""
    monkeypatch.setattr(near_copies, "TILE_ROWS", 16)
    rng = random.Random(3)
    rows, base = [], prose(rng, 120, "abcdefgh").split()
    for i in range(150):
        for _ in range(rng.randint(1, 4)):
            base[rng.randrange(120)] = f"new{rng.random()}"
        rows.append((i, " ".join(base)))
        if i % 3 == 0:
            base = rows[rng.randrange(len(rows))][1].split()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(docs) == brute_force(docs.collect())


def test_empty_table(spark):
    assert found(empty(spark)) == []
