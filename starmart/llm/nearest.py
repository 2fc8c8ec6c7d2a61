"""Nearest vectors by inner product through randomly rotated one-bit codes.

Every vector is rotated by one shared random rotation and kept as the signs of its coordinates
(Gao and Long, "RaBitQ", SIGMOD 2024). The signs and two correction scalars, the vector's length and its inner
product with its own code, estimate the inner product with any query from packed bits alone, with an
error bound. A vector is compared exactly only if its upper bound reaches the k-th best lower bound
of the query, so the estimate decides what is read and never what is returned.

Vectors are padded with zeros before the rotation: longer codes give tighter bounds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starmart.sources.tables import stage

# Vectors and queries of one block; a task holds one block of each.
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096
CODE_BITS = 256
# Bits of a query coordinate, and standard errors of the estimate that the bound spans.
QUERY_BITS = 6
ERRORS = 3.0
SEED = 7

_RESULT = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Distinct ``(vec_id, vector)`` rows whose vector is not missing, empty or zero and holds
    only finite numbers."""
    v = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()


class Codes:
    """One-bit codes of unit vectors and the scalars that correct their estimates."""

    def __init__(self, vectors: np.ndarray, rotation: np.ndarray):
        self.lengths = np.linalg.norm(vectors, axis=1)
        turned = (vectors / self.lengths[:, None]) @ rotation
        bits = turned.shape[1]
        self.words = np.packbits(turned > 0, axis=1, bitorder="little").view(np.uint64)
        # Inner product of each unit vector with its own code, whose coordinates are +-1/sqrt(bits).
        self.own = np.abs(turned).sum(axis=1) / np.sqrt(bits)
        spread = np.sqrt(np.maximum(0.0, 1 - self.own**2)) / self.own
        self.error = ERRORS * spread / np.sqrt(bits - 1)
        self.set_bits = np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)

    def bounds(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the inner products with one rotated query."""
        low, bits = turned.min(), len(turned)
        step = max((turned.max() - low) / (2**QUERY_BITS - 1), np.finfo(float).tiny)
        levels = np.rint((turned - low) / step).astype(np.uint64)
        total = np.zeros(len(self.words), np.int64)
        for b in range(QUERY_BITS):
            plane = np.packbits((levels >> np.uint64(b)) & np.uint64(1) == 1, bitorder="little").view(np.uint64)
            total += np.bitwise_count(self.words & plane).sum(axis=1, dtype=np.int64) << b
        positive = step * total + low * self.set_bits
        whole = step * float(levels.sum()) + low * bits
        estimate = (2 * positive - whole) / np.sqrt(bits) / self.own
        # Rounding moves each coordinate of the query by half a step at most.
        slack = self.error * np.linalg.norm(turned) + step / 2 * np.sqrt(bits / 12) / self.own * ERRORS / np.sqrt(bits)
        return (estimate - slack) * self.lengths, (estimate + slack) * self.lengths


def rotation_of(dimensions: int, bits: int = CODE_BITS) -> np.ndarray:
    """The first ``dimensions`` rows of a random rotation of at least that many coordinates."""
    bits = max(bits, -(-dimensions // 64) * 64)
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((bits, bits)))
    return (q * np.sign(np.diag(r)))[:dimensions]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` to each query, itself left out; ties go to smaller ids."""
    rotation = rotation_of(vectors.shape[1])
    codes, turned, found = Codes(vectors, rotation), queries @ rotation, []
    for q, own, t in zip(queries, query_ids, turned, strict=True):
        lower, upper = codes.bounds(t)
        lower[ids == own] = upper[ids == own] = -np.inf
        least = np.partition(lower, len(lower) - k)[len(lower) - k] if len(lower) > k else -np.inf
        near = np.flatnonzero((upper >= least) & (ids != own))
        exact = (vectors[near] * q).sum(axis=1)
        best = np.lexsort((ids[near], -exact))[:k]
        found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near[best]], "score": exact[best]}))
    return pd.concat(found)


def _search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if queries.empty or vectors.empty:
            return empty
        # Only vectors of equal length have an inner product.
        by_size = {n: v for n, v in vectors.groupby(vectors["vector"].str.len())}
        parts = [search_block(np.stack(q["vector"]), q["vec_id"].to_numpy(), np.stack(by_size[n]["vector"]), by_size[n]["vec_id"].to_numpy(), k)
                 for n, q in queries.groupby(queries["vector"].str.len()) if n in by_size]
        return pd.concat(parts) if parts else empty

    return search


def _deal(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> GroupedData:
    """Put each row into one of its own blocks, once for each block of the other side."""
    dealt = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own), F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))
    return dealt.groupBy(F.col("query_block").cast("int"), F.col("vector_block").cast("int"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product with each vector for which ``is_query`` holds.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id, rank, vec_id, score``: ranks
    start at 1, a query is never its own neighbour, equal scores go to the smaller id, and a query
    with fewer candidates gets them all. Scores are inner products in double precision of the
    original vectors. Missing, empty and zero vectors, and those with missing or non-finite
    components, take no part; repeated rows count once; only vectors of equal length are compared.

    Queries and vectors are dealt into blocks of bounded size by a hash of their ids, and every
    block of queries meets every block of vectors in a task of its own. Equal vectors are dealt over
    all blocks, so a vector that many ids share is no hot key.
    """
    rows = stage(usable(vectors, id_column, vector_column), "vectors")
    queries = rows.where(is_query)
    n_vectors, n_queries = -(-rows.count() // BLOCK_VECTORS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1
    q = _deal(queries, "query_block", n_queries, "vector_block", n_vectors)
    v = _deal(rows, "vector_block", n_vectors, "query_block", n_queries)
    found = q.cogroup(v).applyInPandas(_search(k), _RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
