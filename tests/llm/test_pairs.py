import numpy as np

from kestrel.llm import jaccard, neighbours
from tests.llm.made_up import documents, empty, words


def _sets(rows):
    out = []
    for _, text, *_ in rows:
        w = words(text)
        n = min(5, len(w))
        out.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set())
    return out


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 2)  # buckets of more classes than a tile holds
    docs = documents(spark).where("doc_id is null or doc_id != 8")  # a repeated id is tested below
    rows = docs.collect()
    sets = _sets(rows)
    links, group = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                group = [group[j] if g == group[i] else g for g in group]
    ids = [r.doc_id for r in rows]
    least = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard.link_similar(docs).collect()}
    assert got == {i: (least[g], n) for i, g, n in zip(ids, group, links)}
    assert got[5] == (3, 1)


def test_large_groups_of_near_copies_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 3)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:i] + ["new"] + base[i:]) for i in range(1, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = _sets([(i, t) for i, t in enumerate(texts)])
    links = [sum(a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets) for a in sets]
    got = {r.doc_id: r for r in jaccard.link_similar(docs).collect()}
    assert [got[i].n_links for i in range(len(texts))] == links and {r.class_id for r in got.values()} == {0}


def test_texts_without_words_beside_near_copies(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, None), (3, text + " end"), (4, "")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: (r.class_id, r.n_links) for r in jaccard.link_similar(docs).collect()} == {1: (1, 1), 2: (2, 0), 3: (1, 1), 4: (4, 0)}


def test_rows_of_one_id_and_empty_tables(spark):
    rows = jaccard.link_similar(documents(spark)).where("doc_id = 8").collect()
    assert len(rows) == 2 and all(r.class_id <= 8 and r.n_links >= 1 for r in rows)
    assert jaccard.link_similar(empty(spark)).collect() == []


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.9999), (0.5, 0.9), (0.9, 0.99)):
        bands, rows = jaccard.banding(threshold, recall)
        assert 1 - (1 - threshold ** rows) ** bands >= recall and bands * rows <= jaccard.MAX_HASHES


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 7)
    monkeypatch.setattr(neighbours, "CANDIDATE_ROWS", 50)
    monkeypatch.setattr(neighbours, "SLICE", 16)
    rng = np.random.default_rng(0)
    v = rng.normal(size=(300, 8)).astype(np.float32)
    v[100:160] = v[3]  # many equal vectors
    v[200] *= 1e6
    rows = [(i, x.tolist(), "a") for i, x in enumerate(v)]
    odd = [(1000, None, "a"), (1001, [0.0] * 8, "a"), (1002, [float("nan")] * 8, "a"), (1003, [1.0, None] * 4, "a"),
           (1004, [float("inf")] * 8, "a"), (1005, [1.0, 2.0], "a"), (None, [1.0] * 8, "a"), (5, v[5].tolist(), "a")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, v string")
    got = {}
    for r in neighbours.nearest_neighbours(df.where("vec_id % 10 = 0 or vec_id > 999"), df, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 300, 10))
    exact = v.astype(float)
    for q, found in got.items():
        s = (exact * exact[q]).sum(1)
        s[q] = -np.inf
        best = np.lexsort([np.arange(300), -s])[:5]
        assert [i for i, _ in found] == best.tolist() and np.allclose([x for _, x in found], s[best], rtol=1e-12)


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.nearest_neighbours(df, df, 3).orderBy("query_id").collect()] == [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0), 3).collect() == []
