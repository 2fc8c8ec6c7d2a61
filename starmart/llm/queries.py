"""The corpus operators applied to a folder of corpus tables, each returning its full result.

Every function takes a session and the folder with ``documents``, ``embeddings``, ``benchmark`` and
``labels`` as Parquet. Tokenizer models are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    dart_minhash,
    decontamination,
    fill_in_middle,
    line_dedup,
    nearest,
    pseudonyms,
    secret_scan,
    token_counts,
    toxicity,
    unigram,
)

PIECE_MODEL = "piece_bpe_32k.model"
FOLDS = 5
# Kinds of secrets whose places a digest of their own covers, and the seed of the published cuts.
BASE_SECRETS = ("assign", "access", "hex")
CUT_SEED = 7
# Names the permutation of the published pseudonyms; a job on real data passes a secret of its own.
PUBLIC_KEY = b"published sample"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def is_held_out() -> Column:
    """Whether a document is in the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))


def frequent_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many of them at least ten documents hold, and a digest of the rest."""
    kept = line_dedup.drop_frequent_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents outside the held-out fold."""
    labels = table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.fit(table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, and whether its label was held out."""
    score = toxicity.toxicity_score(toxicity_model(spark, data_dir))
    scored = table(spark, data_dir, "documents").select("doc_id", is_held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonyms.pseudonymise(table(spark, data_dir, "documents").select("doc_id", "text"), PUBLIC_KEY)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every document, and whether decoding them gives the text back."""
    return unigram.encode_documents(table(spark, data_dir, "documents").select("doc_id", "text"), piece_model())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return dart_minhash.near_duplicate_classes(table(spark, data_dir, "documents")).select("doc_id", "class_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark items."""
    return decontamination.benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), piece_model())


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of all secrets in every document, how many there are of the three base kinds, and a digest of these."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = listed(F.filter("secrets", lambda s: s["kind"].isin(*BASE_SECRETS)))
    return found.select("doc_id", *map(count, BASE_SECRETS), F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def middle_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the new text and of the restored one."""
    made = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text"), seed=CUT_SEED)
    back = fill_in_middle.restored(F.col("text"), F.col("form"))
    digests = [F.sha2(c.cast("binary"), 256).alias(name) for c, name in ((F.col("text"), "output_sha256"), (back, "restored_sha256"))]
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", *digests)
