import random

from kestrel.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, id string, v string"


def brute_force(rows, anchors):
    usable = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and abs(x) < 2 ** 18 for x in v):
            v = [int(256 * x // 1) for x in v]
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    found = set()
    for a in anchors & set(usable):
        label, v = usable[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a and len(w) == len(v))
        for p, i, _ in [s for s in scores if s[2] == label][:5]:
            hard = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            found |= {(a, i, rank, j, -p, -n) for rank, (n, j, _) in enumerate(hard, 1)}
    return found


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, rng.randrange(3), [x + rng.gauss(0, 0.4) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(300 + i, i % 2, centres[0]) for i in range(40)]  # ties
    rows += [(400, 1, None), (401, None, centres[0]), (None, 1, centres[0]), (402, 1, [None] * 6), (403, 1, [float("nan")] * 6),
             (404, 1, [float("inf")] * 6), (410, 1, [0.0] * 6), (411, 1, [2.0 ** 17] * 6), (412, 2, [2.0 ** 16.5] * 6), (420, 1, [1.0, 2.0]), (421, 1, [1.0, 2.0]),
             (422, 0, [1.0, 1.0]), (5, 0, centres[1]), rows[7], (430, 1, [])]
    anchors = {i for i, *_ in rows if i is not None and i % 10 == 0}
    df = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    want = brute_force(rows, anchors)
    assert len(want) > 200
    for numbers in (1 << 19, 300):  # one block, and several
        monkeypatch.setattr(negatives, "BLOCK_NUMBERS", numbers)
        monkeypatch.setattr(negatives, "ANCHOR_NUMBERS", numbers)
        got = [tuple(r) for r in negatives.mine_negatives(df.where("vec_id % 10 = 0"), df).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert negatives.mine_negatives(df, df).collect() == []


def test_reading_stops_early():
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(2)
    v = np.r_[rng.integers(0, 50, (5000, 4)), np.full((3, 4), 100)]
    block = negatives._Block(pd.DataFrame({"id": range(5003), "label": 0, "v": list(v)}))
    scored = []
    scores = block._scores
    block._scores = lambda rows, anchor: scored.append(len(rows)) or scores(rows, anchor)
    (ids, found), = block.best(np.ones(4, np.int64), np.ones(5003, bool), [(0, 1000)], 3)
    assert ids.tolist() == [5000, 5001, 5002] and sum(scored) < 100
