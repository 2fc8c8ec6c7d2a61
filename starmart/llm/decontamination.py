"""Find passages of a benchmark in documents with SimHash fingerprints of item-sized windows.

Texts are compared by their five-word shingles, weighted by how often they occur. A window as long as a
benchmark item is laid wherever a document shares a shingle with that item, in line with it: any other
window has a similarity of 0. Each window and each item gets a SimHash fingerprint of 64 bits (Charikar,
"Similarity estimation techniques from rounding algorithms", STOC 2002). The fingerprints are cut into five
blocks; two of them that differ in at most ``RADIUS`` bits differ in at most ``RADIUS // 5`` bits of some
block, so an index of the items under all such neighbours of their blocks misses none of them. The exact
weighted Jaccard similarity decides about every pair found.

Everything is built from SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import checked_broadcast
from starmart.sources.tables import stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two texts at the similarity of 0.8 differ in 10 of 64 bits on average, with a standard deviation of 3.
RADIUS = 19
# The last block has one bit less.
BLOCKS, BLOCK_BITS = 5, 13
BLOCK_RADIUS = RADIUS // BLOCKS
# One bit in each of four 16-bit lanes of a long, so that four sums of bits are taken at once.
_LANES, _LANE_BITS = 0x0001000100010001, 16
# Bits of so many shingles are summed before a lane overflows; the sums go on in lanes of twice the width.
_SLICE = (1 << 15) - 1
_WIDE = 0x0000FFFF0000FFFF


def with_shingles(rows: DataFrame, text: str = "text", *keep: Column) -> DataFrame:
    """``keep`` and ``shingles``, the hashes of the five-word runs of the text in order. A text of one to
    four words has one shingle, and a text without words has none."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0))
    hashed = rows.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("word_hashes"))
    size = F.size("word_hashes")
    starts = F.slice(F.sequence(F.lit(0), F.greatest(size - SHINGLE_WORDS, F.lit(0))), F.lit(1), size)
    run = F.transform(starts, lambda i: F.xxhash64(*[F.get("word_hashes", i + k) for k in range(SHINGLE_WORDS)]))
    return hashed.withColumn("shingles", run).drop("word_hashes")


def _bit_30(sums: Column) -> Column:
    """Bit 30 of both halves of a long, each as the lowest bit of its half."""
    return F.shiftrightunsigned(sums, 30).bitwiseAND(F.lit(1 << 32 | 1))


def simhash(shingles: str) -> Column:
    """The SimHash of an array of hashes: each bit is the one that most of them have there."""
    slices = F.transform(F.sequence(F.lit(0), F.floor(F.size(shingles) / _SLICE).cast("int")), lambda i: F.slice(shingles, i * _SLICE + 1, _SLICE))
    # Added to a sum, this sets bit 30 if the sum is more than half of the shingles.
    most = (F.lit((1 << 30) - 1) - F.floor(F.size(shingles) / 2)) * F.lit(1 << 32 | 1)
    zero = F.lit(0).cast("long")

    def majority(k: int) -> Column:
        """Every 16th bit of the result, from bit ``k`` on."""
        totals = F.transform(slices, lambda part: F.aggregate(part, zero, lambda n, h: n + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_LANES))))
        return F.aggregate(
            totals, F.struct(zero.alias("even"), zero.alias("odd")),
            lambda n, t: F.struct((n["even"] + t.bitwiseAND(F.lit(_WIDE))).alias("even"),
                                  (n["odd"] + F.shiftrightunsigned(t, _LANE_BITS).bitwiseAND(F.lit(_WIDE))).alias("odd")),
            lambda n: F.shiftleft(_bit_30(n["even"] + most).bitwiseOR(F.shiftleft(_bit_30(n["odd"] + most), _LANE_BITS)), k))

    return reduce(Column.bitwiseOR, map(majority, range(_LANE_BITS)))


def unit_cells(shingles: str) -> Column:
    """The ``w`` occurrences of a shingle as ``w`` different hashes, so that the plain Jaccard similarity
    of these sets is the weighted one of the shingles. Expects a sorted array."""
    return F.transform(shingles, lambda s, i: F.xxhash64(s, i - F.array_position(shingles, s)))


def _block(fingerprint: Column, block: int) -> Column:
    return F.shiftrightunsigned(fingerprint, block * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def _fingerprinted(rows: DataFrame) -> DataFrame:
    """Replace ``shingles`` by the fingerprint and the unit cells."""
    ordered = rows.withColumn("shingles", F.array_sort("shingles"))
    return ordered.withColumns({"fingerprint": simhash("shingles"), "cells": unit_cells("shingles")}).drop("shingles")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row_key, doc_id, item_id, first_word, similarity`` of every window that repeats an item."""
    items = with_shingles(benchmark, "text", F.col("item_id")).distinct()
    items = stage(items.withColumn("item", F.xxhash64("item_id", "shingles")), "benchmark-items").where(F.size("shingles") > 0)
    anchors = items.select(F.size("shingles").alias("size"), F.posexplode("shingles").alias("offset", "shingle")).distinct()

    # A plain explode first filters by the size of the array, and would compute the words anew for each shingle.
    shingles = with_shingles(documents, "text", _row_key().alias("row_key")).select("row_key", F.posexplode_outer("shingles").alias("at", "shingle"))
    met = shingles.join(checked_broadcast(anchors), "shingle")
    windows = stage(met.select("row_key", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("first_word"), "size").distinct(), "windows")

    touched = checked_broadcast(windows.select("row_key").distinct())
    texts = documents.select(_row_key().alias("row_key"), "doc_id", "text").join(touched, "row_key", "left_semi")
    runs = with_shingles(texts, "text", F.col("row_key"), F.col("doc_id")).join(checked_broadcast(windows, materialize=False), "row_key")
    laid = runs.select("row_key", "doc_id", "first_word", F.slice("shingles", F.col("first_word") + 1, F.col("size")).alias("shingles"))
    laid = stage(_fingerprinted(laid), "fingerprints")

    known = _fingerprinted(items.select("item_id", "item", "shingles"))
    known = stage(known.select("item_id", "item", F.col("fingerprint").alias("item_fingerprint"), F.col("cells").alias("item_cells")), "item-fingerprints")
    blocks = F.array(*[F.struct(F.lit(b).alias("block"), _block(F.col("item_fingerprint"), b).alias("code")) for b in range(BLOCKS)])
    near = F.filter(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)), lambda x: F.bit_count(x) <= BLOCK_RADIUS)
    index = known.select("item", "item_fingerprint", F.explode(blocks).alias("b")).select(
        "item", "item_fingerprint", "b.block", "b.code", F.explode(near).alias("change"))
    index = index.select("item", "item_fingerprint", "block", F.col("code").bitwiseXOR(F.col("change").cast("long")).alias("code"))

    probes = F.array(*[F.struct(F.lit(b).alias("block"), _block(F.col("fingerprint"), b).alias("code")) for b in range(BLOCKS)])
    probed = laid.select("*", F.explode(probes).alias("b")).select("*", "b.block", "b.code").drop("b")
    differ = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    # A pair can meet in several blocks and counts in the first of them.
    first = F.coalesce(*[F.when(F.bit_count(_block(differ, b)) <= BLOCK_RADIUS, F.lit(b)) for b in range(BLOCKS)])
    pairs = probed.join(checked_broadcast(index), ["block", "code"]).where((F.bit_count(differ) <= RADIUS) & (F.col("block") == first))
    both = pairs.join(checked_broadcast(known.select("item", "item_id", "item_cells"), materialize=False), "item")
    shared = F.size(F.array_intersect("cells", "item_cells"))
    similarity = shared / (F.size("cells") + F.size("item_cells") - shared)
    return both.select("row_key", "doc_id", "item_id", "first_word", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, similarity``: every document and benchmark item that it repeats.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. A document repeats an item if a window of the item's length has a weighted Jaccard similarity of
    at least 0.8 with it. Windows are laid in line with the item, so that some run of five words stands at the
    same place in both; the most similar one is reported, the first of equals, by the number of words before it. Words are compared in lower case and without punctuation. Missing, empty and wordless texts
    repeat nothing. Repeated rows are reported once; rows without an id are reported under NULL.
    """
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"))).alias("best")
    found = _leaks(documents, benchmark).groupBy("doc_id", "item_id").agg(best)
    return found.select("doc_id", "item_id", (-F.col("best.before")).cast("long").alias("first_word"), "best.similarity")


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that repeat a benchmark item; all columns stay as they are."""
    leaking = checked_broadcast(_leaks(documents, benchmark).select("row_key").distinct())
    return documents.join(leaking, _row_key() == leaking["row_key"], "left_anti")
