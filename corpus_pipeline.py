"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode its documents.

Each stage takes the documents that the one before has kept and is written as Parquet below the session's
checkpoint folder, so a lost executor costs no more than its part of the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.dart_minhash import near_duplicate_classes
from starmart.llm.decontamination import drop_leaking_documents
from starmart.llm.line_dedup import drop_frequent_lines
from starmart.llm.toxicity import toxicity_score
from starmart.llm.unigram import encode_documents
from starmart.operators.joins import checked_broadcast
from starmart.sources.tables import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    return docs.where(toxicity_score(queries.toxicity_model(spark, sf_dir))("text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that at least ten documents hold only in the one with the smallest id, and drop the documents
    that lose all their lines. So one whole text of every group of copies stays."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    # Packed, so that no column of the documents can be taken for one of the operator's own.
    kept = drop_frequent_lines(docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("others")), keep_first=True)
    kept = kept.select("doc_id", "text", *[F.col("others")[c].alias(c) for c in others])
    if "n_chars" in others:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the text with the smallest document id of each group of near-duplicates. Texts without words and documents
    without an id belong to no group and stay. Of rows that repeat id and text, one stays."""
    classes = near_duplicate_classes(docs).where("doc_id IS NOT NULL AND text_hash IS NOT NULL")
    is_first = F.struct("doc_id", "text_hash") == F.struct(F.col("class_id").alias("doc_id"), F.col("class_hash").alias("text_hash"))
    rows = stage(classes.groupBy("doc_id", "text_hash", is_first.alias("kept")).count(), "group-members")

    def matching(which: str) -> DataFrame:
        return checked_broadcast(rows.where(which).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")))

    same = (F.col("doc_id").cast("long") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    kept = docs.join(matching("NOT kept"), same, "left_anti")
    # Only rows that are repeated meet each other.
    repeated = matching("kept AND count > 1")
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat an item of the benchmark."""
    return drop_leaking_documents(docs, queries.table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of each text and whether they decode to it."""
    return encode_documents(docs, queries.piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
