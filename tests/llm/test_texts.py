import random
import re

from kestrel.llm import queries
from kestrel.llm.chat import format_chats
from kestrel.llm.fitting import labelled_sample
from kestrel.llm.language import fit_language, identify_language
from kestrel.llm.licenses import scan_licenses
from kestrel.llm.quality import fit_quality, score_quality
from kestrel.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.made_up import documents, empty, prose, words


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # These chat turns are made up for the test.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "more <|im_end|>"), ("assistant", "no")]
    rows = [(1, i, *t) for i, t in enumerate(turns[:2])] + [(2, i, *t) for i, t in enumerate(turns)] + [(3, i, *t) for i, t in enumerate(turns)]
    rows += [(4, 0, "user", "hi"), (4, 1, "assistant", "other")] + [(5, 0, "user", "hi")] + [(2, 1, *turns[1])]
    rows += [(6, None, None, None), (None, 0, "user", "lost"), (7, 0, "user", "long"), (7, 2500, "assistant", "late"), (8, 0, "user", "long")]
    got = {r.conv_id: r for r in format_chats(spark.createDataFrame(
        [(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, a string")).collect()}
    assert set(got) == {2, 4, 6, 7}
    assert got[7].text == "<|im_start|>user\nlong<|im_end|>\n<|im_start|>assistant\nlate<|im_end|>\n"
    assert got[2].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                              "<|im_start|>user\nmore < |im_end|><|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n")
    assert (got[2].n_equal, got[2].n_turns, got[4].n_equal) == (2, 4, 1)
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_license_phrases_equal_brute_force(spark):
    texts = ["Released under the MIT License. Again: UNDER the, mit\nlicense!", "CC BY-NC 4.0 cc by nc", "under the mit licenses", "Apache License, Version 2.0",
             "ünder the mit license under the mit license", None, "", "x " * 20_000 + "under the mit license"]
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        w = words(text)
        want = {label: [p for p in range(len(w)) if w[p:p + len(phrase.split())] == phrase.split()] for phrase, label in phrases.items()}
        assert {(p.label, p.n, p.first, p.last) for p in got[i].phrases} == {(k, len(v), v[0], v[-1]) for k, v in want.items() if v}
        assert got[i].n_words == len(w)
    assert scan_licenses(empty(spark)).collect() == []


def test_license_rules_keep_the_strongest_detection(spark):
    texts = {"licensed under the GNU General Public License, version 3": {"gpl-3"}, "MPL 2.0 license": {"mpl-2"},
             "provided under CC BY-SA 4.0": {"cc-by-sa"}, "a mit of text": set(), "All rights reserved. Simplified BSD License": {"all-rights-reserved", "bsd-2-clause"}}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: {d.label for d in r.detections} for r in scan_licenses(docs).collect()}
    assert got == dict(enumerate(texts.values()))


def _labelled(spark, make, n=400):
    rng = random.Random(5)
    rows = [(i, *make(rng, i)) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label string")
    return df, df.where("doc_id % 4 != 0"), df.where("doc_id % 4 = 0")


def test_languages_of_held_out_and_mixed_texts(spark):
    letters = {"xx": "abcde", "yy": "mnopq", "zz": "uvwéy"}
    df, train, test = _labelled(spark, lambda rng, i: (prose(rng, 30, letters[k := sorted(letters)[i % 3]]), k))
    model = fit_language(labelled_sample(df, train, "label"))
    got = identify_language(test, model).join(test, "doc_id").collect()
    assert sum(r.lang_pred == r.label for r in got) > 0.95 * len(got) and all(0 <= r.score <= 1 for r in got)
    rng = random.Random(2)
    mixed = spark.createDataFrame([(1, prose(rng, 60, "abcde") + " " + prose(rng, 30, "mnopq"))], "doc_id long, text string")
    share = identify_language(mixed, model).first().word_shares
    assert abs(share[0] - 2 / 3) < 0.1 and abs(share[1] - 1 / 3) < 0.1
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(documents(spark), model).collect()}
    assert odd[100] == odd[101] == odd[102] == ("und", 0.0) and odd[1][0] == "xx"
    assert identify_language(empty(spark), model).collect() == []
    untaught = fit_language(labelled_sample(df, train.limit(0), "label"))
    assert {(r.lang_pred, r.score) for r in identify_language(documents(spark), untaught).collect()} == {("und", 0.0)}


def test_rare_languages_are_learned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "LANGUAGE_ROWS", 40)
    letters, rng = {"xx": "abcde", "yy": "mnopq", "zz": "uvwéy"}, random.Random(3)
    langs = ["zz" if i in (20, 21, 22, 23) else ("xx", "yy")[i % 2] for i in range(800)]
    rows = [(i, prose(rng, 30, letters[k]), k) for i, k in enumerate(langs)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.lang_pred for r in queries.document_languages(spark, str(tmp_path)).collect()}
    assert [got[i] for i in (20, 21, 22, 23)] == ["zz"] * 4


def test_toxicity_of_held_out_texts(spark):
    def make(rng, i):  # the insult is made up; it also stands in compounds
        return re.sub("^", rng.choice(["zzinsult ", "zzinsulting ", "zzinsulted "]) if i % 5 == 0 else "", prose(rng, 40)), str(int(i % 5 == 0))

    df, train, test = _labelled(spark, make, 600)
    model = fit_toxicity(labelled_sample(df, train.selectExpr("doc_id", "int(label) label"), "label"))
    got = score_toxicity(test, model).join(test, "doc_id").collect()
    assert sum((r.score >= 0.3) == (r.label == "1") for r in got) > 0.95 * len(got)
    odd = score_toxicity(documents(spark), model).collect()
    assert len(odd) == documents(spark).count() and all(0 <= r.score < 0.5 for r in odd)
    assert score_toxicity(empty(spark), model).collect() == []
    single = fit_toxicity(labelled_sample(df, train.selectExpr("doc_id", "0 label"), "label"))
    assert all(r.score < 0.01 for r in score_toxicity(test, single).collect())


def test_two_ordinary_words_may_be_toxic_only_together(spark):
    # The insult is made up. One text in ten is toxic, also of those with either ordinary word.
    kinds = {"river stone": 3, "river": 27, "stone": 27, "zzinsult": 7, "": 36}

    def make(rng, i):
        kind = rng.choices(list(kinds), kinds.values())[0]
        text = prose(rng, 40).split() + kind.split()
        rng.shuffle(text)
        return " ".join(text), kind

    df, train, test = _labelled(spark, make, 2000)
    toxic = "int(label in ('river stone', 'zzinsult')) label"
    model = fit_toxicity(labelled_sample(df, train.selectExpr("doc_id", toxic), "label"))
    got = score_toxicity(test, model).join(test, "doc_id").collect()
    for kind in kinds:
        scores = [r.score >= 0.3 for r in got if r.label == kind]
        right = sum(s == (kind in ("river stone", "zzinsult")) for s in scores)
        assert len(scores) > 5 and right > 0.9 * len(scores), kind


def test_quality_grades_keep_their_order(spark):
    def make(rng, i):
        text = prose(rng, 40)
        return (text.upper() + "!!", text.replace(" ", " | "), text)[i % 3], str(i % 3)

    df, train, test = _labelled(spark, make, 600)
    model = fit_quality(labelled_sample(df, train.selectExpr("doc_id", "int(label) label"), "label"))
    got = score_quality(test, model).collect()
    assert sum(round(r.expected_grade) == int(r.label) for r in got) > 0.9 * len(got)
    assert all(r.reach[0] >= r.reach[1] for r in got)
    odd = score_quality(documents(spark), model)
    assert odd.columns[:5] == documents(spark).columns and odd.where("expected_grade between 0 and 2").count() == documents(spark).count()
    assert score_quality(empty(spark), model).collect() == []
    single = fit_quality(labelled_sample(df, train.selectExpr("doc_id", "3 label"), "label"))
    assert {r.expected_grade for r in score_quality(test, single).collect()} == {3.0}
