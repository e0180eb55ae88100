"""Corpus preparation jobs over a folder of Parquet tables: (spark, source_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.chat import format_chats
from kestrel.llm.decontaminate import find_benchmark_passages
from kestrel.llm.fitting import labelled_sample
from kestrel.llm.jaccard import link_similar
from kestrel.llm.language import fit_language, identify_language
from kestrel.llm.licenses import scan_licenses
from kestrel.llm.near_copies import find_near_copies
from kestrel.llm.neighbours import nearest_neighbours
from kestrel.llm.packing import pack_documents
from kestrel.llm.phrases import find_phrases
from kestrel.llm.quality import fit_quality, score_quality
from kestrel.llm.repeats import remove_repeats
from kestrel.llm.toxicity import fit_toxicity, score_toxicity
from kestrel.session import table_path

TOKENIZER = "byte_bpe_50k.json"  # in the folder that TOKENIZER_DIR names
LANGUAGE_ROWS = 2000  # texts to learn languages from, about as many of each
TOXIC_FROM = 0.3  # a text counts as toxic from this score on


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def _held_out() -> Column:
    """Every fourth document, by a hash of its id, is kept from training to measure on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _distinct_labels(names: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(names)), ",")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every embedding whose id is divisible by 20."""
    vectors = _read(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, 20)


def formatted_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, in the chat template."""
    return format_chats(_read(spark, source_dir, "conversations"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the ``lang`` of those not held out."""
    docs = _read(spark, source_dir, "documents")
    model = fit_language(labelled_sample(docs, docs.where(~_held_out()), "lang", LANGUAGE_ROWS, evenly=True))
    found = identify_language(docs, model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "word_shares")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class and number of near copies of every document, by runs of five words."""
    return link_similar(_read(spark, source_dir, "documents"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in every document: fixed phrases by place, and what the rules add."""
    found = scan_licenses(_read(spark, source_dir, "documents"))
    base, rules = F.col("phrases"), F.col("detections")
    return found.select(
        "doc_id", "n_words", F.aggregate(base, F.lit(0).cast("long"), lambda n, x: n + x.n).alias("n_base"),
        F.array_min(base.first).alias("first_word"), F.array_max(base.last).alias("last_word"),
        _distinct_labels(base.label).alias("base_labels"), _distinct_labels(F.concat(base.label, rules.label)).alias("labels"),
        F.greatest(F.coalesce(F.array_max(rules.weight), F.lit(0.0)), F.when(F.size(base) > 0, 1.0).otherwise(0.0)).alias("score"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of those not held out."""
    docs = _read(spark, source_dir, "documents")
    labels = _read(spark, source_dir, "labels").where(~_held_out())
    found = score_toxicity(docs, fit_toxicity(labelled_sample(docs, labels, "toxic")))
    return found.select("doc_id", _held_out().alias("held_out"), "score",
                        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected grade of every document and its chance of reaching each grade."""
    docs = _read(spark, source_dir, "documents")
    labels = _read(spark, source_dir, "labels").where(~_held_out())
    found = score_quality(docs.select("doc_id", "text"), fit_quality(labelled_sample(docs, labels, "quality")))
    return found.select("doc_id", _held_out().alias("held_out"), "expected_grade", "reach")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document, or piece of a long one, in training sequences of 2048 tokens."""
    packed = pack_documents(_read(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and of which items."""
    found = find_benchmark_passages(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items.cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages that a document of smaller id has."""
    found = remove_repeats(_read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents to keep of each group of near copies: the one of smallest id."""
    found = find_near_copies(_read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def strong_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return find_phrases(_read(spark, source_dir, "documents"))
