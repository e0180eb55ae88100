"""Documents made up for the tests: prose of random words, copies of it, and odd rows."""

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, start string, id string, bucket string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def prose(rng, n, letters="abcdeé"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) for _ in range(n))


def documents(spark, n=40, seed=1):
    """Texts with shared passages, exact and near copies, a long one, nulls, an empty and a repeated row.

    The other columns have names that the operators use themselves.
    """
    rng = random.Random(seed)
    shared = prose(rng, 30)
    texts = [prose(rng, rng.randint(12, 90)) for _ in range(n)]
    for i in range(0, n, 4):
        texts[i] = f"{prose(rng, 9)}. {shared}, {prose(rng, 5)}"
    texts[5] = texts[3]
    texts[7] = texts[6] + " end"
    rows = list(enumerate(texts)) + [(100, None), (101, ""), (102, "..! "), (103, "a" * 300), (104, prose(rng, 30_000)), (105, "One two"),
                                     (None, shared), (8, texts[8])]
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in rows], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
