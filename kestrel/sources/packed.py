"""Packed text forms of component-job inputs.

Scores: each line holds comma-separated quoted ids, a double bar ``||``, then the scores in
the same order. Graphs: a vertex file of comma-separated ids and an edge file of
comma-separated tokens that alternate source and target. Blank tokens are dropped; lines
whose parts do not pair up are rejected with an error, never silently trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _tokens(c: Column) -> Column:
    """Comma-separated tokens exactly as written, without blank ones."""
    return F.filter(F.split(c, ","), lambda t: F.trim(t) != "")


def parse_packed_scores(lines: DataFrame, col: str = "value") -> DataFrame:
    """(id, score) pairs from packed score lines; every line counts."""
    parts = F.split(F.col(col), r"\|\|", 2)
    # Spaces around the quotes are not part of an id, those inside are.
    ids = F.transform(_tokens(parts[0]), lambda t: F.regexp_replace(t, "^ *[\"']|[\"'] *$", ""))
    scores = F.transform(_tokens(F.element_at(parts, 2)), lambda t: t.cast("double"))
    # The checks sit inside the value that is exploded, so they cannot be pruned away.
    pairs = (F.when(F.size(parts) < 2, F.raise_error(F.lit("packed score line without '||'")))
             .when(F.size(ids) != F.size(scores),
                   F.raise_error(F.lit("packed score line: id and score lists differ in length")))
             .otherwise(F.arrays_zip(ids.alias("ids"), scores.alias("scores"))))
    return (lines.select(F.explode(pairs).alias("p"))
            .select(F.col("p.ids").alias("id"), F.col("p.scores").alias("score")))


def read_packed_scores(spark: SparkSession, path: str) -> DataFrame:
    return parse_packed_scores(spark.read.text(path))


def parse_packed_vertices(lines: DataFrame, col: str = "value") -> DataFrame:
    """(id) for every token of the vertex lines."""
    return lines.select(F.explode(_tokens(F.col(col))).alias("id"))


def parse_packed_edges(lines: DataFrame, col: str = "value") -> DataFrame:
    """(src, dst) from alternating tokens; a line with an odd token count is an error."""
    toks = _tokens(F.col(col))
    # Both halves are taken in one pass each, so that a long line costs no more a token than a short one.
    pairs = F.arrays_zip(F.filter(toks, lambda t, i: i % 2 == 0).alias("src"), F.filter(toks, lambda t, i: i % 2 == 1).alias("dst"))
    checked = (F.when(F.size(toks) % 2 == 1, F.raise_error(F.lit("packed edge line has an odd number of tokens")))
               .otherwise(pairs))
    return lines.select(F.posexplode(checked).alias("pos", "p")).select("p.src", "p.dst")


def read_packed_graph(spark: SparkSession, vertex_path: str, edge_path: str) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges) from the two packed files."""
    return (parse_packed_vertices(spark.read.text(vertex_path)),
            parse_packed_edges(spark.read.text(edge_path)))
