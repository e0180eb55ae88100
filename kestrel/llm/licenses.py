"""Licence notices in texts, by ordered signature rules.

A rule is a keyword with patterns for the words before and from it. Only texts that pass a
quick search for any keyword phrase are taken apart, and a rule is tried only where its
keyword stands. Detections inside a detection of higher priority are dropped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import WORD

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


class Rule(NamedTuple):
    keyword: str
    before: str
    after: str
    priority: int
    label: str
    weight: float


# Names of licences as they stand in notices: keyword, pattern from the keyword on, label.
NAMES = [
    ("mit", "mit", "mit"), ("expat", "expat", "mit"), ("x11", "x11", "x11"), ("isc", "isc", "isc"),
    ("apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?", "apache-2"),
    ("apache", "apache(?: software)?(?: license)?(?: version)? 1 1", "apache-1.1"),
    ("apache", "apache(?: software)?(?: license)?(?: version)? 1 0", "apache-1"),
    ("bsd", "bsd 2 clause", "bsd-2-clause"), ("bsd", "bsd 3 clause", "bsd-3-clause"), ("bsd", "bsd 4 clause", "bsd-4-clause"),
    ("simplified", "simplified bsd", "bsd-2-clause"), ("new", "new bsd", "bsd-3-clause"), ("modified", "modified bsd", "bsd-3-clause"),
    ("0bsd", "0bsd", "0bsd"), ("bsd", "bsd", "bsd"),
    ("gnu", "gnu general public license(?: version)? (?:v)?3(?: 0)?", "gpl-3"),
    ("gnu", "gnu general public license(?: version)? (?:v)?2(?: 0)?", "gpl-2"), ("gnu", "gnu general public", "gpl"),
    ("gpl", "gpl(?: version)? (?:v)?3(?: 0)?", "gpl-3"), ("gpl", "gpl(?: version)? (?:v)?2(?: 0)?", "gpl-2"), ("gpl", "gpl", "gpl"),
    ("gplv3", "gplv3", "gpl-3"), ("gplv2", "gplv2", "gpl-2"),
    ("gnu", "gnu lesser general public license(?: version)? (?:v)?3(?: 0)?", "lgpl-3"),
    ("gnu", "gnu lesser general public license(?: version)? (?:v)?2 1", "lgpl-2.1"), ("gnu", "gnu lesser general public", "lgpl"),
    ("gnu", "gnu library general public", "lgpl-2"), ("lgpl", "lgpl", "lgpl"),
    ("gnu", "gnu affero general public", "agpl-3"), ("agpl", "agpl", "agpl-3"), ("gnu", "gnu free documentation", "gfdl"),
    ("mozilla", "mozilla public(?: license)?(?: version)? 1 1", "mpl-1.1"), ("mozilla", "mozilla public(?: license)?(?: version)? 2(?: 0)?", "mpl-2"),
    ("mozilla", "mozilla public", "mpl"), ("mpl", "mpl(?: version)? 2(?: 0)?", "mpl-2"),
    ("eclipse", "eclipse public(?: license)?(?: version)? 1(?: 0)?", "epl-1"), ("eclipse", "eclipse public(?: license)?(?: version)? 2(?: 0)?", "epl-2"),
    ("common", "common development and distribution", "cddl"), ("cddl", "cddl", "cddl"), ("common", "common public", "cpl"),
    ("boost", "boost software", "boost"), ("artistic", "artistic license 2(?: 0)?", "artistic-2"), ("artistic", "artistic", "artistic"),
    ("zlib", "zlib", "zlib"), ("libpng", "libpng", "libpng"), ("openssl", "openssl", "openssl"), ("php", "php", "php"),
    ("python", "python software foundation", "psf"), ("psf", "psf", "psf"), ("ruby", "ruby", "ruby"), ("postgresql", "postgresql", "postgresql"),
    ("academic", "academic free", "afl"), ("open", "open software", "osl"), ("open", "open database", "odbl"), ("odbl", "odbl", "odbl"),
    ("open", "open data commons attribution", "odc-by"), ("open", "open government", "ogl"), ("sil", "sil open font", "ofl"),
    ("european", "european union public", "eupl"), ("eupl", "eupl", "eupl"), ("microsoft", "microsoft public", "ms-pl"),
    ("microsoft", "microsoft reciprocal", "ms-rl"), ("universal", "universal permissive", "upl"), ("blue", "blue oak model", "blue-oak"),
    ("do", "do what the fuck you want to public", "wtfpl"), ("wtfpl", "wtfpl", "wtfpl"), ("beerware", "beerware", "beerware"),
    ("server", "server side public", "sspl"), ("elastic", "elastic", "elastic"), ("business", "business source", "busl"),
    ("cc", "cc by nc", "cc-by-nc"), ("cc", "cc by nc sa", "cc-by-nc-sa"), ("cc", "cc by nc nd", "cc-by-nc-nd"),
    ("cc", "cc by sa", "cc-by-sa"), ("cc", "cc by nd", "cc-by-nd"), ("cc", "cc by", "cc-by"), ("cc0", "cc0", "cc0"),
    ("creative", "creative commons zero", "cc0"), ("creative", "creative commons attribution noncommercial", "cc-by-nc"),
    ("creative", "creative commons attribution non commercial", "cc-by-nc"), ("creative", "creative commons attribution sharealike", "cc-by-sa"),
    ("creative", "creative commons attribution share alike", "cc-by-sa"), ("creative", "creative commons attribution noderivatives", "cc-by-nd"),
    ("creative", "creative commons attribution", "cc-by"), ("creative", "creative commons", "cc"),
]
# How notices mention a name: words before it, words after it, priority, weight. Longer names win in each.
FRAMES = [
    ("(?:licensed|released|distributed|available|published|provided) under (?:the |a |an )?(?:terms of the )?", "(?: licen[cs]e)?", 3, 0.95),
    ("under (?:the |a |an )?(?:terms of the )?", " licen[cs]e", 2, 0.9),
    ("(?:spdx licen[cs]e identifier|licen[cs]e) ", "", 2, 0.9),
    ("", " licen[cs]e", 1, 0.7),
]
RULES = [Rule(keyword, before, f"{name}{after}", priority, label, weight)
         for keyword, name, label in NAMES for before, after, priority, weight in FRAMES] + [
    Rule("rights", "all ", "rights reserved", 1, "all-rights-reserved", 0.5),
    Rule("public", "(?:in|into|to) the ", "public domain", 1, "public-domain", 0.6),
    Rule("unlicense", "", "unlicense", 1, "unlicense", 0.8),
    Rule("proprietary", "", "proprietary and confidential", 1, "proprietary", 0.7)]

# One of these stands in every notice that a rule can match.
GATE = ["licen[cs]", "rights", "public", "proprietary", " under "]
SPAN = 16  # words looked at before and from a keyword


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _words_of(text: Column) -> Column:
    """``text`` as "| word word ... ", lower-cased, so that each word follows one space."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit("| "), F.trim(F.regexp_replace(lower, f"[^{WORD}]+", " ")), F.lit(" "))


def _phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """array<struct<n, first, last, label>>: where each phrase stands, by word number."""
    total = _spaces(words)

    def of(phrase: str, label: str) -> Column:
        pieces = F.split(words, f"(?= {phrase} )")
        return F.struct((F.size(pieces) - 1).cast("long").alias("n"),
                        _spaces(F.element_at(pieces, 1)).cast("long").alias("first"),
                        (total - _spaces(F.element_at(pieces, -1))).cast("long").alias("last"), F.lit(label).alias("label"))

    return F.filter(F.array(*[of(p, label) for p, label in phrases.items()]), lambda x: x.n > 0)


def _detections(words: Column, rules: list[Rule]) -> Column:
    """Detections of all rules, sorted by place: array<struct<start, end, priority, label, weight>>."""
    table = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in (
        ("keyword", r.keyword), ("before", f"(?:^| ){r.before}$"), ("after", f"^{r.after}(?= )"),
        ("priority", r.priority), ("label", r.label), ("weight", r.weight))]) for r in rules])
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in rules})])
    listed = F.split(F.trim(words), " ")  # element 0 is the bar
    places = F.filter(F.transform(listed, lambda w, i: F.struct(w.alias("w"), i.alias("i"))),
                      lambda x: F.array_contains(keywords, x.w))

    def at(place: Column) -> Column:
        left = F.concat(F.array_join(F.slice(listed, F.greatest(place.i + 1 - SPAN, F.lit(1)), F.least(place.i, F.lit(SPAN))), " "), F.lit(" "))
        right = F.concat(F.array_join(F.slice(listed, place.i + 1, SPAN), " "), F.lit(" "))
        hits = F.filter(table, lambda r: (r.keyword == place.w) & F.rlike(right, r.after) & F.rlike(left, r.before))
        return F.transform(hits, lambda r: F.struct(
            (place.i - 1 - _spaces(F.ltrim(F.regexp_substr(left, r.before)))).alias("start"),
            (place.i + _spaces(F.regexp_substr(right, r.after))).alias("end"),
            r.priority.alias("priority"), r.label.alias("label"), r.weight.alias("weight")))

    return F.array_sort(F.flatten(F.transform(places, at)))


def _unsuppressed(found: Column) -> Column:
    """Detections that no stronger one contains: of higher priority, or longer at the same.

    No detection is longer than two spans and few start at one word, so those that can
    contain another stand near it in the sorted list.
    """
    near = 4 * SPAN

    def covered(d: Column, i: Column) -> Column:
        around = F.slice(found, F.greatest(i + 1 - near, F.lit(1)), 2 * near)
        return F.exists(around, lambda e: (e.start <= d.start) & (e.end >= d.end) & (
            (e.priority > d.priority) | ((e.priority == d.priority) & (e.end - e.start > d.end - d.start))))

    return F.filter(found, lambda d, i: ~covered(d, i))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, rules: list[Rule] = RULES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, phrases, detections): the licence notices of every text.

    ``phrases`` of the result lists each given phrase that occurs, with its number of places
    and the word numbers of the first and last; ``detections`` lists what the rules found, as
    word spans with label, priority and weight. Words are counted from 0. Phrases and
    patterns are in lower case with single spaces. A null or empty text has no words and no
    detections; repeated rows each give a row; other columns of ``docs`` are ignored.
    """
    gap = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
    gate = "(?i)" + "|".join([*[g.strip() for g in GATE], *[p.replace(" ", gap) for p in phrases]])
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col).alias("id"), F.regexp_count(text, F.lit(f"[A-Z{WORD}]+")).cast("long").alias("n_words"),
                       F.when(text.rlike(gate), _words_of(text)).alias("words"))
    found = read.select("id", "n_words", _phrase_places(F.col("words"), phrases).alias("phrases"),
                        _detections(F.col("words"), rules).alias("found"))
    none = [F.coalesce(c, F.array().cast(t)) for c, t in (
        (F.col("phrases"), "array<struct<n:bigint,first:bigint,last:bigint,label:string>>"),
        (_unsuppressed(F.col("found")), "array<struct<start:int,end:int,priority:int,label:string,weight:double>>"))]
    return found.select(F.col("id").alias(id_col), "n_words", none[0].alias("phrases"), none[1].alias("detections"))
