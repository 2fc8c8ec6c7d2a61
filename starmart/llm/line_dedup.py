"""Remove lines that many documents repeat, such as licences, menus and boilerplate.

Lines are compared by key: the line without ASCII white space at its ends, with A-Z in lower
case. The number of documents of each key is counted over pairs of 64-bit hashes, summed within
each batch before they are shuffled. Keys in enough documents go into a sharded minimal perfect
hash whose arrays hold a fingerprint and the count per key. Documents then look their lines up in
these arrays, so neither lines nor texts are shuffled to meet each other, and a line that a third
of all documents hold costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.perfect_hash import CountIndex, build
from starmart.session import limit_batches
from starmart.sources.tables import stage

WHITE_SPACE = " \t\n\x0b\f\r"
# Keys of one shard of the index, and keys looked up in one pass over the documents. A key takes
# about 17 bytes, so the arrays sent to the executors for one pass stay below 40 MB.
SHARD_KEYS = 50_000
PASS_KEYS = 2_000_000
# Texts are cut into lines in steps of about this many bytes.
STEP_BYTES = 4_000_000

_INDEX_SCHEMA = "shard int, sizes array<bigint>, bits array<bigint>, before array<bigint>, fingerprints array<bigint>, counts array<bigint>"
_KEPT_SCHEMA = "struct<text: string, n_lines: bigint, n_dropped: bigint>"
_SEEDS = ("line keys, one..", "line keys, two..")
# Sorts documents without an id behind all others.
_LAST = 2**63 - 1


def _steps(texts: pa.Array) -> Iterator[slice]:
    """Slices of ``texts`` of about ``STEP_BYTES`` each. Lines and their hashes take several times the room of a text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // STEP_BYTES, prepend=0)) + 1
    edges = np.unique([0, *cuts, len(texts)]).tolist()
    return map(slice, edges, edges[1:])


def _lines(texts: pa.Array) -> pa.ListArray:
    """The lines of each text; a missing or empty text has one empty line."""
    return pc.split_pattern(texts.fill_null(""), "\n")


def _hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two independent hashes of each line's key, and the key's length in code points."""
    keys = pc.ascii_lower(pc.ascii_trim(lines, characters=WHITE_SPACE))
    values = keys.to_numpy(zero_copy_only=False)
    first, second = (pd.util.hash_array(values, hash_key=s, categorize=False) for s in _SEEDS)
    return first, second, pc.utf8_length(keys).to_numpy()


def _holder(doc_id: Column, text: Column) -> Column:
    """Names a document by its id, or by its text if it has none. Never 0, which stands for no line in the index."""
    return F.when(doc_id.isNotNull(), F.xxhash64(doc_id.cast("long"))).otherwise(F.xxhash64(text)).bitwiseOR(F.lit(1))


def frequent_lines(documents: DataFrame, min_documents: int, min_chars: int = 1, holders: bool = False) -> DataFrame:
    """``(a, b, documents)``: hash pair and number of documents of each line key found in at
    least ``min_documents`` documents. With ``holders``, ``documents`` has a column ``_holder``, and
    the result has ``holder``: that of the document with the smallest id among those with the line."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b[part] for b in batches for part in _steps(b.column(0))):
            lines = _lines(batch.column(0))
            a, b, chars = _hashes(lines.flatten())
            seen = pd.DataFrame({"of": lines.value_parent_indices(), "a": a.view("i8"), "b": b.view("i8")})[chars >= min_chars]
            seen = seen.drop_duplicates()
            for i, name in enumerate(firsts, 1):
                seen[name] = batch.column(i).to_numpy()[seen["of"]]
            by_key = seen.groupby(["a", "b"], sort=False)
            held = by_key.size().to_frame("documents").assign(**{name: by_key[name].min() for name in firsts})
            yield pa.RecordBatch.from_pandas(held.reset_index(), preserve_index=False)

    firsts = ["id", "holder"] if holders else []
    columns = [F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), F.col("_holder")] if holders else []
    held = documents.select("text", *columns).mapInArrow(count, ", ".join(f"{c} bigint" for c in ("a", "b", "documents", *firsts)))
    counts = held.groupBy("a", "b").agg(F.sum("documents").alias("documents"), *[F.min(c).alias(c) for c in firsts])
    frequent = counts.where(F.col("documents") >= min_documents)
    if not holders:
        return frequent
    # Among documents without an id, the one with the smallest holder counts as the first.
    first = F.when(F.col("id") < _LAST, _holder(F.col("id"), F.lit(""))).otherwise(F.col("holder"))
    return frequent.select("a", "b", "documents", first.alias("holder"))


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    index = build(rows["a"].to_numpy().view("u8"), rows["b"].to_numpy().view("u8"), rows["value"].to_numpy())
    arrays = (index.sizes, index.bits.view("i8"), index.before, index.fingerprints.view("i8"), index.counts)
    return pd.DataFrame([[rows["shard"].iloc[0], *arrays]], columns=["shard", "sizes", "bits", "before", "fingerprints", "counts"])


def index_lines(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard of the perfect hash over ``(a, b, value)`` rows."""
    sharded = lines.withColumn("shard", F.pmod("a", F.lit(shards)).cast("int"))
    return sharded.groupBy("shard").applyInPandas(_build_shard, _INDEX_SCHEMA)


def _dropper(held: Broadcast[dict[int, CountIndex]], n_shards: int, min_chars: int):
    """A column function from a text and its holder to the text without the lines that ``held`` lists for
    another value than this holder."""

    def drop_some(texts: pa.Array, holders: pa.Array) -> pa.Array:
        nested = _lines(texts)
        lines, of = nested.flatten(), nested.value_parent_indices().to_numpy()
        a, b, chars = _hashes(lines)
        own = holders.to_numpy()[of]
        shard, frequent = np.mod(a.view("i8"), n_shards), np.zeros(len(a), bool)
        for k, index in held.value.items():
            at = np.flatnonzero((shard == k) & (chars >= min_chars))
            value = index.lookup(a[at], b[at])
            frequent[at] = (value != 0) & (value != own[at])
        n_lines, n_dropped = np.bincount(of, minlength=len(texts)), np.bincount(of[frequent], minlength=len(texts))
        offsets = np.concatenate([[0], np.cumsum(n_lines - n_dropped)]).astype(np.int32)
        kept = pa.ListArray.from_arrays(pa.array(offsets), lines.filter(pa.array(~frequent)))
        columns = [pc.binary_join(kept, "\n"), pa.array(n_lines), pa.array(n_dropped)]
        return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])

    @F.arrow_udf(_KEPT_SCHEMA)
    def drop(texts: pa.Array, holders: pa.Array) -> pa.Array:
        parts = [drop_some(texts[part], holders[part]) for part in _steps(texts)]
        return pa.concat_arrays(parts) if parts else drop_some(texts, holders)

    # Otherwise a filter on the result would compute it a second time.
    return drop.asNondeterministic()


def drop_frequent_lines(documents: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Drop every line whose key is in at least ``min_documents`` documents.

    ``text`` becomes the other lines, joined by line feeds, and two columns are added:
    ``n_lines``, the number of lines before dropping, and ``n_dropped`` (columns of these names are
    replaced). All other columns and all rows stay. Missing and empty texts have one empty line,
    which is never dropped, and their text becomes empty. Repeated rows count as documents of their
    own. ``min_chars`` is the shortest key that may be dropped and must be at least 1.

    With ``keep_first``, the document with the smallest ``doc_id`` among those with a line keeps it, so that
    no line is lost from the corpus, and documents that lose all their lines but blank ones are dropped. Rows
    that share this id all keep the line. Documents without an id come last, in the order of a hash of their text.

    The index is read in passes of at most ``PASS_KEYS`` keys. There is one pass unless more lines
    than that are frequent; further passes work on what the previous one has left.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    limit_batches(documents.sparkSession)
    context = documents.sparkSession.sparkContext
    if keep_first:
        documents = documents.withColumn("_holder", _holder(F.col("doc_id"), F.col("text")))
    frequent = stage(frequent_lines(documents, min_documents, min_chars, keep_first), "frequent-lines")
    n_shards = -(-frequent.count() // SHARD_KEYS) or 1
    values = frequent.select("a", "b", F.col("holder" if keep_first else "documents").alias("value"))
    index = stage(index_lines(values, n_shards), "line-index")
    per_pass = PASS_KEYS // SHARD_KEYS
    holder = F.col("_holder") if keep_first else F.lit(0).cast("long")
    out = documents
    for start in range(0, n_shards, per_pass):
        rows = index.where(F.col("shard").between(start, start + per_pass - 1)).toArrow().to_pandas()
        shards = {int(r.shard): CountIndex(r.sizes, r.bits.view("u8"), r.before, r.fingerprints.view("u8"), r.counts)
                  for r in rows.itertuples()}
        out = out.withColumn("text", _dropper(context.broadcast(shards), n_shards, min_chars)(F.col("text"), holder))
        earlier = {"n_lines": F.col("n_lines"), "n_dropped": F.col("n_dropped") + F.col("text.n_dropped")} if start else {}
        new = {"n_lines": F.col("text.n_lines"), "n_dropped": F.col("text.n_dropped")} | earlier | {"text": F.col("text.text")}
        out = out.withColumns(new)
        if start + per_pass < n_shards:
            out = stage(out, "kept-lines")
    if not keep_first:
        return out
    blank = F.btrim("text", F.lit(WHITE_SPACE)) == ""
    return out.where((F.col("n_dropped") == 0) | ~blank).drop("_holder")
