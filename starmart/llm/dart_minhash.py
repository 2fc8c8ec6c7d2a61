"""Groups of near-duplicate documents through DartMinHash signatures and banded joining.

The five-word shingles of a document, weighted by how often they occur, are its elements. Each
element owns a region as wide as its weight. Darts, whose number and places follow from hashes alone,
are thrown at the regions in order of their rank, and every coordinate of the signature keeps the
earliest dart that lands in it (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).
Two documents agree in a coordinate with the probability of their weighted Jaccard similarity. The time
for a document does not grow with the length of the signature times that of the text.

Documents with equal words are one text from the start. Texts that agree in a band of coordinates meet in a
bucket. All members of a bucket are first compared with one of them, the one whose shingles are in the
most other texts: it is the closest to what the members have in common, so it finds nearly all links, and a
bucket that holds a third of all documents costs one comparison per member. Links found make components.

Where a bucket still holds several components, only pairs across them can join two groups. Similar texts must share
one of their rarest shingles, early enough in both for the rest to suffice (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008). That rule loses no pair and leaves few to compare. Every comparison is an exact
one of the shingle counts.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import chunks, count_cells, mix, shingle_hashes, word_hashes
from starmart.operators.graph import connected_components
from starmart.operators.joins import checked_broadcast
from starmart.session import limit_batches
from starmart.sources.tables import stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the similarity of 0.8 shares none of the 32 bands of 6 coordinates once in 17,000 times.
BANDS = 32
BAND_COORDINATES = 6
# Darts are thrown in slabs of the rank axis; the first is this wide, each later one as wide as all before.
FIRST_SLAB = 1 / 16
# A signature takes as many darts for a short text as for one of about this many characters.
LEAST_CHARS = 1_500

# Counters of the table that tells rare cells from common ones. Cells may share a counter: any order of cells finds
# all pairs, a true one only finds fewer false ones.
COUNTERS = 1 << 20

_SKETCH_SCHEMA = "doc_id long, text_hash long, words_a long, words_b long, bands array<long>, cells array<int>"


@cache
def _poisson(mean: float) -> np.ndarray:
    """The chances of at most 0, 1, 2, ... darts when ``mean`` are expected."""
    n = np.arange(int(mean + 12 * np.sqrt(mean) + 20))
    logs = n * np.log(mean) - mean - np.concatenate([[0.0], np.cumsum(np.log(n[1:]))])
    return np.cumsum(np.exp(logs))


def _fraction(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) / 2.0**53


def signatures(cells: np.ndarray, of: np.ndarray, n: int, coordinates: int) -> np.ndarray:
    """An ``n`` by ``coordinates`` array of signatures; ``of`` names the document of each unit cell.
    Rows of documents without cells hold the largest integer."""
    empty = np.uint64(2**64 - 1)
    out = np.full(n * coordinates, empty)
    slab, low, width = 0, 0.0, FIRST_SLAB
    while len(cells):
        h = mix(cells ^ mix(np.full(1, slab, np.uint64)))
        darts = np.searchsorted(_poisson(width), _fraction(h))
        hit = np.repeat(np.arange(len(cells)), darts)
        number = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(h[hit] ^ mix(number.astype(np.uint64) + np.uint64(1)))
        rank = (low + width * _fraction(mix(dart))).astype(np.float32)
        # Ranks are positive, so the bits of these floats sort like their values.
        value = rank.view(np.uint32).astype(np.uint64) << np.uint64(32) | dart >> np.uint64(32)
        np.minimum.at(out, of[hit] * coordinates + (dart % np.uint64(coordinates)).astype(np.int64), value)
        open_ = (out.reshape(n, -1) == empty).any(axis=1)[of]
        cells, of = cells[open_], of[open_]
        slab, low, width = slab + 1, low + width, low + width
    return out.reshape(n, coordinates)


def sketch(texts: list[str | None]) -> pd.DataFrame:
    """Hash pair of the words, band hashes and unit cells of each text; NULL hashes without words."""
    words, counts = word_hashes(texts)
    shingles, of = shingle_hashes(words, counts, SHINGLE_WORDS)
    cells, n = count_cells(shingles, of), len(texts)
    sig = signatures(cells, of, n, BANDS * BAND_COORDINATES).reshape(n, BANDS, BAND_COORDINATES)
    bands = np.repeat(mix(np.arange(BANDS, dtype=np.uint64))[None], n, axis=0)
    for k in range(BAND_COORDINATES):
        bands = mix(bands ^ sig[:, :, k])
    at, of_word = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts), np.repeat(np.arange(n), counts)
    pair = np.zeros((2, n), np.uint64)
    for row, salt in zip(pair, (1, 2), strict=True):
        np.add.at(row, of_word, mix(words ^ mix(at.astype(np.uint64) * np.uint64(2) + np.uint64(salt))))
    small, some = np.split((cells >> np.uint64(32)).astype(np.uint32).view(np.int32), np.cumsum(np.bincount(of, minlength=n))[:-1]), counts > 0
    return pd.DataFrame({"words_a": pd.array(pair[0].view("i8"), "Int64").copy(), "words_b": pair[1].view("i8"),
                         "bands": list(bands.view("i8")), "cells": small}).where(pd.Series(some), None)


def _sketches(documents: DataFrame) -> DataFrame:
    def run(batches):
        for b in batches:
            for part in chunks(b["text"], least=LEAST_CHARS):
                yield sketch(b["text"].iloc[part].tolist()).assign(doc_id=b["doc_id"].iloc[part].array, text_hash=b["text_hash"].iloc[part].array)

    return documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInPandas(run, _SKETCH_SCHEMA)


def _links(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """The ``(a, b)`` pairs whose weighted Jaccard similarity is at least ``SIMILARITY``."""
    pairs = checked_broadcast(pairs)
    first = cells.select(F.col("text_id").alias("a"), F.col("cells").alias("cells_a"))
    second = cells.select(F.col("text_id").alias("b"), F.col("cells").alias("cells_b"))
    heads = checked_broadcast(pairs.select("a").distinct())
    both = second.join(pairs, "b").join(first.join(heads, "a"), "a")
    shared = F.size(F.array_intersect("cells_a", "cells_b"))
    return both.where(shared >= SIMILARITY * (F.size("cells_a") + F.size("cells_b") - shared)).select("a", "b")


def _by_rarity(texts: DataFrame) -> DataFrame:
    """``text_id, cells, own, common``: the cells of each text, the rarest among ``texts`` first, how many of them are
    certain to be in no other text, and the mean logarithm of their numbers of texts."""
    counter = F.explode(F.transform("cells", lambda c: c.bitwiseAND(F.lit(COUNTERS - 1)))).alias("counter")
    counted = texts.select(counter).groupBy("counter").count().toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["count"].to_numpy()
    held = texts.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf("cells array<int>, own int, common double")
    def sort(cells: pd.Series) -> pd.DataFrame:
        rows = []
        for c in cells:
            n = held.value[c & (COUNTERS - 1)]
            rows.append((c[np.lexsort((c, n))], int((n == 1).sum()), float(np.log(n).mean())))
        return pd.DataFrame(rows, columns=["cells", "own", "common"])

    return texts.select("text_id", sort("cells").alias("s")).select("text_id", "s.*")


def _pairs_across(texts: DataFrame) -> DataFrame:
    """The ``(a, b)`` pairs of texts in different groups that can be similar, judged by their rarest cells.

    ``texts`` has ``text_id, cells, own`` as from :func:`_by_rarity`, and ``component`` and ``members``, its group and
    the size of that.
    """
    size = F.size("cells")
    # A similar text of any size shares one of these cells, and none that this text has for itself.
    reach = size - F.ceil(SIMILARITY * size).cast("int") + 1
    rare = F.slice("cells", F.col("own") + 1, F.greatest(reach - F.col("own"), F.lit(0)))
    postings = texts.select("text_id", "component", "members", "own", size.alias("size"), F.posexplode(rare).alias("at", "cell"))
    postings = stage(postings.withColumn("left", F.col("size") - F.col("own") - F.col("at")).drop("own", "at"), "rare-cells")
    # The largest group of a cell meets the others, and never itself.
    most = F.max(F.struct("members", "component"))["component"].alias("largest")
    mixed = postings.groupBy("cell").agg(most, F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("cell", "largest")
    postings = stage(postings.join(mixed, "cell").drop("members"), "mixed-cells")
    x, y = postings.where("component <> largest").alias("x"), postings.alias("y")
    apart = (F.col("x.component") < F.col("y.component")) | (F.col("y.component") == F.col("y.largest"))
    needed = (F.col("x.size") + F.col("y.size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    enough = F.least("x.left", "y.left") >= needed
    met = x.join(y, (F.col("x.cell") == F.col("y.cell")) & (F.col("x.component") != F.col("y.component")) & apart & enough)
    return met.select(F.least("x.text_id", "y.text_id").alias("a"), F.greatest("x.text_id", "y.text_id").alias("b")).distinct()


def _components(buckets: DataFrame, cells: DataFrame) -> DataFrame:
    """``(text_id, component)`` of the texts that are linked to another one. ``buckets`` has ``band, text_id``."""
    texts = stage(_by_rarity(cells), "cells-by-rarity")
    heads = buckets.join(texts.select("text_id", "common"), "text_id").groupBy("band").agg(F.max(F.struct("common", "text_id"))["text_id"].alias("a"))
    pairs = buckets.join(heads, "band").select("a", F.col("text_id").alias("b")).where("a <> b").distinct()
    links = stage(_links(pairs, texts), "links")
    groups = stage(connected_components(links, "a", "b").select(F.col("node").alias("text_id"), "component"), "groups")

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    grouped = stage(buckets.join(groups, "text_id", "left").withColumn("component", F.coalesce("component", "text_id")), "grouped-buckets")
    mixed = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = grouped.join(mixed, "band", "left_semi").select("text_id", "component").distinct().join(sizes, "component", "left").fillna(1, "members")
    more = stage(_links(_pairs_across(texts.join(open_, "text_id")), texts), "more-links")
    if more.isEmpty():
        return groups
    of = lambda side: open_.select(F.col("text_id").alias(side), F.col("component").alias(f"of_{side}"))
    joined = connected_components(more.join(of("a"), "a").join(of("b"), "b").select("of_a", "of_b"), "of_a", "of_b")
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    every = groups.unionByName(open_.where("members = 1").select("text_id", "component")).distinct()
    return every.join(joined, "component", "left").select("text_id", F.coalesce("whole", "component").alias("component"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, class_id, class_hash)``: one row per row of ``documents``, where documents linked by a weighted
    Jaccard similarity of at least 0.8, directly or through others, share the smallest of their ids.

    Words are compared in lower case and without punctuation. A document of fewer than five words has
    one shingle of all its words. Missing, empty and wordless texts resemble nothing and are classes of
    their own, as are rows without an id, whose class is NULL. Repeated rows share their class, and rows that
    share an id but not their text are compared each by its own text. ``text_hash`` is the ``xxhash64`` of the text, which
    tells such rows apart, and ``class_id`` and ``class_hash`` are those of the first row of the class. Both hashes are NULL for
    texts without words.
    """
    limit_batches(documents.sparkSession)
    key = ["words_a", "words_b"]
    rows = stage(_sketches(documents), "sketches")
    worded = rows.where(F.col("words_a").isNotNull() & F.col("doc_id").isNotNull())
    texts = worded.groupBy(*key).agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).withColumn("text_id", F.monotonically_increasing_id())
    texts = stage(texts, "texts")
    kept = worded.join(checked_broadcast(texts, materialize=False), key).where("doc_id = first.doc_id AND text_hash = first.text_hash").select("text_id", "bands", "cells")

    members = kept.select("text_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).where("low < high")
    buckets = stage(members.join(shared, "band", "left_semi").distinct(), "buckets")
    near = checked_broadcast(buckets.select("text_id").distinct())
    groups = _components(buckets, kept.select("text_id", "cells").join(near, "text_id", "left_semi").dropDuplicates(["text_id"]))

    grouped = stage(texts.join(groups, "text_id"), "grouped-texts")
    first = grouped.groupBy("component").agg(F.min("first").alias("class"))
    classes = texts.join(grouped.join(first, "component").select("text_id", "class"), "text_id", "left").select(*key, F.coalesce("class", "first").alias("class"))
    found = rows.select("doc_id", F.when(F.col("words_a").isNotNull(), F.col("text_hash")).alias("text_hash"), *key).join(classes, key, "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("class.doc_id", "doc_id"))
    return found.select("doc_id", "text_hash", own.alias("class_id"), F.when(F.col("doc_id").isNotNull(), F.col("class.text_hash")).alias("class_hash"))
