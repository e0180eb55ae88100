"""Raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that the one before kept, and the folder of source
tables. Its result is written before the next begins, so a run that loses machines goes on
from there. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontaminate import SPAN, find_benchmark_passages
from kestrel.llm.fitting import labelled_sample
from kestrel.llm.jaccard import link_similar
from kestrel.llm.packing import pack_documents
from kestrel.llm.quality import fit_quality, score_quality
from kestrel.llm.repeats import LAST_ID, remove_repeats
from kestrel.session import run_dir, table_path, write_table

LEAST_CHANCE = 0.2  # of more than the lowest grade, for a document to stay
TOKENIZER = "byte_bpe_50k.json"  # in the folder that TOKENIZER_DIR names


def _with_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, text, document): each row once more as a whole, so that its columns may have any names."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are almost surely of the lowest grade. One grade, or none, rejects none.

    Null texts count as empty. Repeated rows are judged alike.
    """
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = score_quality(_with_rows(docs), fit_quality(labelled_sample(docs, labels, "quality")))
    better = F.coalesce(F.try_element_at("reach", F.lit(1)), F.lit(1.0))
    return scored.where(better >= LEAST_CHANCE).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents keep the one of smallest id; of repeated rows keep one.

    Texts without words, null ones too, are similar to nothing and stay.
    """
    first = link_similar(docs).where("doc_id <=> class_id").select(F.col("doc_id").alias("first")).distinct()
    kept = _with_rows(docs).join(first, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).select("document.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left.

    Documents that were empty or null before stay as they are. Repeated rows are cut alike. ``n_chars``
    follows the text.
    """
    key = [F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "text_hash"]
    # Only changed texts travel to the join; the others are in ``docs``.
    left = remove_repeats(docs).where((F.col("n_bytes") == 0) | (F.octet_length("kept") > 0)).select(
        *key, F.when(F.size("spans") > 0, F.col("kept")).alias("kept")).dropDuplicates(["id", "text_hash"])
    found = _with_rows(docs).withColumn("text_hash", F.xxhash64("text")).select(*key, "text", "document").join(left, ["id", "text_hash"])
    # A cut may leave half a character, which is no text.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"))
    changed = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return found.select(F.when(F.col("kept").isNull(), F.col("document")).otherwise(changed).alias("document")).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ``SPAN`` words in a row of a benchmark item. Shorter items, which any text
    may hold by chance, drop none."""
    # The text's hash tells documents of one id apart.
    key = F.xxhash64("doc_id", "text")
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = find_benchmark_passages(docs.select(key.alias("doc_id"), "text"), items)
    held = found.where(F.exists("spans", lambda s: s.end - s.start >= SPAN)).select(F.col("doc_id").alias("found"))
    return _with_rows(docs).join(held, key == F.col("found"), "left_anti").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their place in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [("quality classifier", keep_good), ("n-gram Jaccard join", drop_near_copies), ("suffix-array dedup", cut_repeats),
          ("benchmark decontamination", drop_contaminated), ("best-fit packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each kept is written to a folder of this run.

    Extra columns of ``documents`` pass through all stages but the last. Empty tables give no sequences.
    """
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
