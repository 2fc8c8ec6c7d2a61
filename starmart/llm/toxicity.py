"""Toxicity scores from a lexicon of stems that tolerates misspelling and weighs context.

The lexicon is learned: word beginnings that are much more frequent in documents labelled toxic.
Each word of a text is looked up by a Levenshtein automaton over the trie of stems. A match counts with
the log ratio of its frequencies in toxic and other documents, apart for exact and misspelled
ones. A match between quotation marks within a window of characters reports what someone else said, and
counts in a sum of its own. A logistic model over these sums gives the score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.lexicon import StemAutomaton
from starmart.llm.text import WORD, chunks
from starmart.operators.joins import checked_broadcast
from starmart.session import limit_batches
from starmart.sources.tables import stage

# Stems of the lexicon, and the beginnings of words considered for it.
MAX_STEMS = 200
STEM_LETTERS = range(4, 11)
# A stem is at least so many times as frequent in toxic documents, even if the log of that ratio is two
# standard errors too high.
LEAST_RATIO = 4.0
# Most characters between a match and the marks on either side that make it a quotation.
QUOTE_WINDOW = 60
# A quotation runs from an opening mark to the closing one of its kind; where both look alike, within a line.
QUOTATION = re.compile("\"[^\"\n]*\"|“[^“”]*”|«[^«»]*»|„[^„“”]*[“”]")
RIDGE = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """``weights[edits][i]`` is what a match of stem ``i`` counts; ``coefficients`` belong to the
    intercept and the three sums of :func:`evidence`."""

    stems: tuple[str, ...] = ()
    weights: tuple[tuple[float, ...], ...] = ((), ())
    coefficients: tuple[float, ...] = field(default=(-2.0, 0.0, 0.0, 0.0))

    def score(self, text: str | None) -> float:
        """The chance that the text is toxic; a missing text counts as an empty one."""
        z = float(np.dot(self.coefficients, evidence(text, self)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


@lru_cache(maxsize=4)
def _automaton(stems: tuple[str, ...]) -> StemAutomaton:
    return StemAutomaton(list(stems))


def matches(text: str | None, stems: tuple[str, ...]) -> dict[str, tuple[int, int]]:
    """``(edits, stem number)`` of each distinct word of the text that matches a stem."""
    find = _automaton(stems).find
    return {w: hit for w in set(WORD.findall((text or "").lower())) if (hit := find(w))}


def quotations(text: str) -> list[tuple[int, int]]:
    """Where the quotations of a text begin and end, marks included."""
    return [m.span() for m in QUOTATION.finditer(text)]


def is_quoted(text: str, word: str, quoted: list[tuple[int, int]]) -> bool:
    """Whether every occurrence of ``word`` stands in one of the quotations, close to both of its marks."""
    at = text.find(word)
    while at >= 0:
        begin, end = quoted[i] if (i := bisect_right(quoted, (at, len(text))) - 1) >= 0 else (0, 0)
        after = at + len(word)
        if after >= end or at - begin > QUOTE_WINDOW or end - after > QUOTE_WINDOW:
            return False
        at = text.find(word, at + 1)
    return True


def terms(text: str | None, stems: tuple[str, ...]) -> list[tuple[int, int, int]]:
    """``(edits, stem number, sum)`` of each match, where the sums are those of exact, misspelled and quoted ones."""
    if not (found := matches(text, stems)):
        return []
    lower = text.lower()
    quoted = quotations(lower)
    return [(edits, stem, 2 if is_quoted(lower, word, quoted) else edits) for word, (edits, stem) in found.items()]


def summed(found: Iterable[tuple[int, int, int]], weights: tuple[tuple[float, ...], ...]) -> tuple[float, float, float]:
    """The summed weights of exact, misspelled and quoted matches, on a root scale."""
    sums = [0.0, 0.0, 0.0]
    for edits, stem, k in found:
        sums[k] += weights[edits][stem]
    return tuple(math.copysign(math.sqrt(abs(x)), x) for x in sums)


def evidence(text: str | None, model: ToxicityModel) -> tuple[float, float, float, float]:
    """1, and the three sums of the matches in a text."""
    return 1.0, *summed(terms(text, model.stems), model.weights)


def learn_stems(words: DataFrame) -> tuple[str, ...]:
    """Choose stems from ``(word, toxic, documents)`` counts."""
    spans = F.array(*[F.substring("word", 1, n) for n in STEM_LETTERS])
    stems = words.select(F.explode(F.array_distinct(spans)).alias("stem"), "toxic", "documents").where(F.char_length("stem") >= min(STEM_LETTERS))
    counts = stems.groupBy("stem").agg(*[F.sum(F.when(F.col("toxic") == k, F.col("documents")).otherwise(0)).alias(f"n{k}") for k in (0, 1)])
    total = {r.toxic: r.n for r in words.groupBy("toxic").agg(F.sum("documents").alias("n")).collect()}
    ratio = (F.col("n1") + 0.5) / (F.col("n0") + 0.5) * (total.get(0, 0) + 1) / (total.get(1, 0) + 1)
    error = F.sqrt(1 / (F.col("n1") + 0.5) + 1 / (F.col("n0") + 0.5))
    ranked = counts.withColumn("ratio", ratio).where(F.log("ratio") - 2 * error >= math.log(LEAST_RATIO))
    ranked = ranked.orderBy(F.desc(F.col("n1") * F.log("ratio")), F.desc(F.char_length("stem")), "stem").limit(20 * MAX_STEMS)
    chosen: list[str] = []
    for r in ranked.collect():
        if len(chosen) < MAX_STEMS and not any(r.stem.startswith(s) or s.startswith(r.stem) for s in chosen):
            chosen.append(r.stem)
    return tuple(sorted(chosen))


def fit_logistic(rows: DataFrame, x: list[str], y: str, times: str) -> tuple[float, ...]:
    """Ridge logistic regression of ``y`` on an intercept and the columns ``x`` by Newton's method. Each row counts ``times``
    times. A step needs only sums over the rows, which Spark adds up."""
    inputs = [F.lit(1.0), *map(F.col, x)]
    n = len(inputs)
    b, penalty = np.zeros(n), np.diag([0.01] + [RIDGE] * (n - 1))
    upper = np.triu_indices(n)
    for _ in range(100):
        z = sum((t * float(c) for t, c in zip(inputs, b, strict=True)), F.lit(0.0))
        p = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), z))))
        at = rows.select(*[t.alias(f"t{i}") for i, t in enumerate(inputs)], (F.col(times) * (F.col(y) - p)).alias("error"), (F.col(times) * p * (1 - p)).alias("weight"))
        sums = at.agg(*[F.sum(F.col("error") * F.col(f"t{i}")) for i in range(n)],
                      *[F.sum(F.col("weight") * F.col(f"t{i}") * F.col(f"t{j}")) for i, j in zip(*upper, strict=True)]).first()
        curve = np.zeros((n, n))
        curve[upper] = sums[n:]
        curve = np.triu(curve) + np.triu(curve, 1).T
        step = np.linalg.solve(curve + penalty, np.array(sums[:n]) - penalty @ b)
        b += step
        if np.abs(step).max() < 1e-8:
            return tuple(b.tolist())
    raise RuntimeError("the toxicity model did not converge")


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a model from ``documents (doc_id, text)`` and ``labels (doc_id, toxic)``.

    All labelled documents are used. Rows without a label or an id are left out. Without a single toxic label the model
    has no stems and gives every text the same low score.
    """
    limit_batches(documents.sparkSession)
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = checked_broadcast(known.dropDuplicates(["doc_id"]))
    rows = stage(documents.select("doc_id", "text").join(known, "doc_id").select("text", "toxic"), "labelled")

    def count_words(batches):
        for b in batches:
            for part in chunks(b["text"]):
                held = Counter((w, y) for t, y in zip(b["text"].iloc[part], b["toxic"].iloc[part], strict=True) for w in set(WORD.findall((t or "").lower())))
                yield pd.DataFrame([(w, y, n) for (w, y), n in held.items()], columns=["word", "toxic", "documents"])

    words = rows.mapInPandas(count_words, "word string, toxic int, documents long")
    stems = learn_stems(stage(words.groupBy("word", "toxic").agg(F.sum("documents").alias("documents")), "labelled-words"))

    def match(batches):
        for b in batches:
            yield pd.DataFrame({"toxic": b["toxic"], "found": [terms(t, stems) for t in b["text"]]})

    found = stage(rows.mapInPandas(match, "toxic int, found array<struct<edits: int, stem: int, part: int>>"), "matches")
    counts = found.select("toxic", F.explode("found").alias("f")).groupBy("toxic", "f.edits", "f.stem").count().collect()
    size = {r.toxic: r["count"] for r in found.groupBy("toxic").count().collect()}
    held = np.zeros((2, 2, len(stems)))
    for r in counts:
        held[r.toxic, r.edits, r.stem] = r["count"]
    ratio = np.log((held[1] + 0.5) / (size.get(1, 0) + 1)) - np.log((held[0] + 0.5) / (size.get(0, 0) + 1))
    weights = tuple(map(tuple, ratio.tolist()))
    if not size:
        return ToxicityModel(stems, weights)

    def measure(batches):
        for b in batches:
            x = [summed([(m["edits"], m["stem"], m["part"]) for m in f], weights) for f in b["found"]]
            yield pd.DataFrame(x, columns=["exact", "misspelled", "quoted"]).assign(toxic=b["toxic"].array)

    sums = ["exact", "misspelled", "quoted"]
    measured = found.mapInPandas(measure, "exact double, misspelled double, quoted double, toxic int").groupBy(*sums, "toxic").count()
    return ToxicityModel(stems, weights, fit_logistic(stage(measured, "evidence"), sums, "toxic", "count"))


def toxicity_score(model: ToxicityModel):
    """A column function from text to its score between 0 and 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype(float)

    return score
