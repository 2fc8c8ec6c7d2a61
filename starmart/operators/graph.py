"""Graph algorithms on edge DataFrames: connected components and weighted PageRank.

Both iterate joins and aggregations over distributed edge and vertex tables; every few rounds
the working tables are staged as Parquet below the session's checkpoint folder, which cuts the
lineage (so plans stay small) and lets a lost executor resume from the last staged round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root
from starmart.operators.joins import DEFAULT_BROADCAST_ROWS
from starmart.sources.tables import stage

# Rounds between lineage cuts.
CHECKPOINT_EVERY = 6


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges as ``(src, dst)`` with both directions present, self-loops removed."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src IS NOT NULL AND dst IS NOT NULL")
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where("src <> dst").distinct()


def _large_star(e: DataFrame) -> DataFrame:
    # Each node links its larger neighbours to the smallest node of its closed neighbourhood.
    m = e.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    out = e.where("dst > src").join(m, "src").select(F.col("dst").alias("a"), F.col("m").alias("b"))
    return out


def _small_star(e: DataFrame) -> DataFrame:
    # Each node links itself and its smaller neighbours to the smallest of them.
    smaller = e.where("dst < src")
    m = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    links = smaller.join(m, "src").select(F.col("dst").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("src").alias("a"), F.col("m").alias("b"))
    return links.unionByName(own)


def _as_undirected(pairs: DataFrame) -> DataFrame:
    p = pairs.where("a <> b")
    return p.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        p.select(F.col("b").alias("src"), F.col("a").alias("dst"))).distinct()


def _fingerprint(e: DataFrame) -> tuple:
    """Size and two order-independent hash sums of a distinct edge set: equal fingerprints
    mean an unchanged edge set (a false match needs two 64-bit hash sums to collide at once).
    Read from the staged edges, so it costs a scan of a small Parquet table, not a shuffle."""
    row = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")),
                F.sum(F.hash("dst", "src").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Alternates the large-star and small-star operations (Kiveris et al., "Connected Components
    in MapReduce and Beyond", SoCC 2014) until the edge set stops changing; this converges in
    O(log^2 n) rounds, and each round is a few shuffles of the edge table. Returns
    ``(node, component)`` for every node that appears on an edge.
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node")))
    nodes = nodes.where("node IS NOT NULL").distinct()
    e = stage(undirected_edges(edges, src, dst), "components")
    previous = _fingerprint(e)
    for _ in range(max_rounds):
        e = stage(_as_undirected(_small_star(_as_undirected(_large_star(e)))), "components")
        current = _fingerprint(e)
        if current == previous:
            break
        previous = current
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every node points at its component's smallest id, which has no smaller neighbour.
    star = e.groupBy("src").agg(F.min("dst").alias("m"))
    labels = nodes.join(star, nodes.node == star.src, "left").select(
        "node", F.least(F.coalesce("m", "node"), F.col("node")).alias("component"))
    return labels


def weighted_pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_rounds: int = 500,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Weighted PageRank on an undirected graph.

    ``edges`` holds one row per undirected edge with a positive weight. Solves
    ``r(v) = (1 - d) / N + d * sum_u r(u) * w(u, v) / W(u)``, where ``W(u)`` is the total weight
    at ``u`` and ``N`` the number of nodes; stops when the largest change of a rank between
    rounds is below ``tolerance``. Returns ``(node, rank)``; ranks sum to 1.

    The walk on an undirected graph has real eigenvalues, so the power iteration is
    accelerated with Chebyshev weights (Golub and Van Loan, "Matrix Computations", 10.1.5):
    ``x(k+1) = w(k+1) * (T(x(k)) - x(k-1)) + x(k-1)``, which needs about a third of the rounds
    of the plain iteration for the same error. Each node's state row carries its current and
    previous rank; one round is one join of the transition table (with a marked self-loop per
    node that carries the state along) to the state, broadcast when the node count is at most
    ``broadcast_rows``, and one aggregation per node.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    directed = e.unionByName(e.where("src <> dst").select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    directed = directed.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_weight = directed.groupBy("src").agg(F.sum("w").alias("total"))
    moves = directed.join(out_weight, "src").select(
        "src", "dst", (F.lit(damping) * F.col("w") / F.col("total")).alias("p"), F.lit(False).alias("own"))
    own = out_weight.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("own"))
    transition = stage(moves.unionByName(own), "pagerank")
    n = out_weight.count()
    if n == 0:
        return spark.createDataFrame([], "node int, rank double")
    small = n <= broadcast_rows
    teleport = (1.0 - damping) / n
    # Start from the walk's stationary distribution without teleports (weighted degree over
    # total weight), which is close to the answer on undirected graphs.
    grand = out_weight.agg(F.sum("total")).first()[0]
    start = out_weight.select(F.col("src").alias("node"), (F.col("total") / F.lit(grand)).alias("rank"))
    state = stage(start.withColumn("prev", F.col("rank")), "pagerank")
    weight_k = 1.0
    for k in range(1, max_rounds + 1):
        if k == 2:
            weight_k = 1.0 / (1.0 - damping * damping / 2.0)
        elif k > 2:
            weight_k = 1.0 / (1.0 - damping * damping * weight_k / 4.0)
        current = state.withColumnRenamed("node", "src")
        current = F.broadcast(current) if small else current
        joined = transition.join(current, "src")
        step = joined.groupBy(F.col("dst").alias("node")).agg(
            (F.lit(teleport) + F.sum(F.col("rank") * F.col("p"))).alias("t"),
            F.max(F.when(F.col("own"), F.col("rank"))).alias("cur"),
            F.max(F.when(F.col("own"), F.col("prev"))).alias("old"),
        )
        state = step.select("node", (F.lit(weight_k) * (F.col("t") - F.col("old")) + F.col("old")).alias("rank"),
                            F.col("cur").alias("prev"))
        if k % CHECKPOINT_EVERY:
            continue
        state = stage(state, "pagerank")
        delta = state.agg(F.max(F.abs(F.col("rank") - F.col("prev")))).first()[0]
        if delta is None or delta < tolerance:
            break
    else:
        raise RuntimeError("the ranks did not converge")
    return state.select("node", "rank")
