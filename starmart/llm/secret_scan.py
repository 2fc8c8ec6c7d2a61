"""Find secrets such as passwords, access keys and tokens in texts through a trigram index.

Each rule is a regular expression. The runs of letters that every match must hold are taken from the expression and
cut into trigrams, which gives a Boolean query: one of several lists of trigrams must be there as a whole (Cox, "Regular
Expression Matching with a Trigram Index", 2012). The index keeps, for each trigram that a rule asks for, a bitmap of the
texts that hold it. Bitmaps of a list are intersected, those of all lists united, and only the texts left are searched
with the expressions. Rules without such letters search every text.

A text's place in the bitmaps is a hash of the text, so copies share it, and texts that meet there by chance are only
searched in vain. Everything runs on Spark's own functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import checked_broadcast
from starmart.sources.tables import stage

# Texts and places of one bitmap, and places per text.
BITMAP_PLACES = 32_768
PLACES_PER_TEXT = 4
# Bitmaps take 4 KB each; more than this many are not sent to the executors but joined by shuffling.
BROADCAST_BITMAPS = 60_000
# An expression with more alternatives than this is cut where they arise.
MAX_ALTERNATIVES = 64
_GAP = "\0"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters are secrets of this ``kind``."""

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0

    @cached_property
    def trigrams(self) -> list[list[str]]:
        """Lists of lower-case trigrams; every match holds one list as a whole. Empty if there are none to ask for."""
        texts = _alternatives(re._parser.parse(self.pattern))
        lists = {tuple(sorted({t[i:i + 3] for i in range(len(t) - 2) if _GAP not in t[i:i + 3]})) for t in texts}
        return [] if () in lists else [list(found) for found in sorted(lists)]


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", "AKIA[A-Z0-9]+", 16),
    Rule("hex", "[0-9a-f]{32,}"),
    # Published formats of private keys and of tokens of code hosts, chat services, maps and web sessions.
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", "AIza[A-Za-z0-9_-]{35}"),
    Rule("session", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def _alternatives(parts) -> list[str]:
    """The letters, in lower case, that texts matched by a parsed expression hold; gaps stand for anything else."""
    found = [""]
    for op, value in parts:
        match str(op):
            case "LITERAL":
                new = [chr(value).lower()]
            case "IN" if all(str(o) == "LITERAL" for o, _ in value):
                new = [chr(v).lower() for _, v in value]
            case "SUBPATTERN":
                new = _alternatives(value[-1])
            case "BRANCH":
                new = [text for branch in value[1] for text in _alternatives(branch)]
            case "MAX_REPEAT" if value[1] == 1:
                new = ["", *_alternatives(value[2])]
            case "MAX_REPEAT" if value[0] >= 1:
                new = [text + _GAP for text in _alternatives(value[2])]
            case _:
                new = [_GAP]
        found = [a + b for a in found for b in (new if len(found) * len(new) <= MAX_ALTERNATIVES else [_GAP])]
    return found


def _place(text: Column, n_bitmaps: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(n_bitmaps * BITMAP_PLACES))


def candidates(documents: DataFrame, rules: tuple[Rule, ...], n_bitmaps: int) -> DataFrame:
    """``bucket, places``: bitmaps of the texts that can hold a match of a rule with trigrams."""
    queries = [(f"{rule.kind} {i}", len(trigrams), t) for rule in rules for i, trigrams in enumerate(rule.trigrams) for t in trigrams]
    asked = sorted({t for *_, t in queries})
    texts = documents.select(_place(F.col("text"), n_bitmaps).alias("place"), F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in asked]))
    # Copies of a text count once, so a text that a third of all documents hold is no hot place.
    postings = texts.select("place", F.explode(held).alias("trigram")).distinct()
    postings = postings.select("trigram", F.bitmap_bucket_number("place").alias("bucket"), F.bitmap_bit_position("place").alias("at"))
    # All steps below group within a bucket, so the bitmaps stay where they are built.
    index = postings.repartition("bucket").groupBy("bucket", "trigram").agg(F.bitmap_construct_agg("at").alias("places"))
    lists = {t: F.array(*[F.struct(F.lit(q).alias("query"), F.lit(n).alias("n")) for q, n, own in queries if own == t]) for t in asked}
    of_trigram = F.coalesce(*[F.when(F.col("trigram") == t, array) for t, array in lists.items()])
    terms = index.select("bucket", "places", F.explode(of_trigram).alias("q")).select("bucket", "places", "q.*")
    # A trigram without a bitmap in this bucket is in none of its texts.
    whole = terms.groupBy("bucket", "query", "n").agg(F.bitmap_and_agg("places").alias("places"), F.count(F.lit(1)).alias("found")).where("found = n")
    return whole.groupBy("bucket").agg(F.bitmap_or_agg("places").alias("places"))


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """``(start, order, end)`` of the rule's secrets in code points, from left to right."""
    pattern = F.lit(rule.pattern)
    found, value = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    pieces = F.arrays_zip(F.split(text, rule.pattern).alias("before"), found.alias("match"), value.alias("value"))
    none = F.array().cast("array<struct<start: int, order: int, end: int>>")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.char_length(piece["before"])
        end = start + F.char_length(F.coalesce(piece["match"], F.lit("")))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end")))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.when(F.char_length(piece["value"]) >= rule.min_chars, span).otherwise(none)).alias("spans"))

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(F.rlike(text, pattern), spans).otherwise(none)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` of all secrets in ``text``.

    Places are counted in code points from 0, and ``end`` is the first one after the secret. Secrets are sorted by
    ``start``, then in the order of ``rules``; those of one rule never overlap. All rows and other columns stay (a
    column named ``secrets`` is replaced). Missing and empty texts hold none.
    """
    n_bitmaps = -(-documents.count() * PLACES_PER_TEXT // BITMAP_PLACES) or 1
    indexed = tuple(rule for rule in rules if rule.trigrams)
    rows = documents.withColumn("_place", _place(F.col("text"), n_bitmaps))
    likely = F.lit(False)
    if indexed:
        found = stage(candidates(documents, indexed, n_bitmaps), "secret-candidates").withColumnsRenamed({"bucket": "_bucket", "places": "_places"})
        found = checked_broadcast(found, max_rows=BROADCAST_BITMAPS, materialize=False)
        rows = rows.withColumn("_bucket", F.bitmap_bucket_number("_place")).join(found, "_bucket", "left")
        at = F.bitmap_bit_position("_place").cast("int")
        byte = F.conv(F.hex(F.substring("_places", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
        likely = F.coalesce(F.getbit(byte, at.bitwiseAND(F.lit(7))) == 1, F.lit(False))
    none = F.array().cast("array<struct<start: int, order: int, end: int>>")
    spans = [_matches(F.col("text"), rule, i) for i, rule in enumerate(rules)]
    spans = [F.when(likely, s).otherwise(none) if rule in indexed else s for rule, s in zip(rules, spans, strict=True)]
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    named = F.transform(F.array_sort(F.concat(*spans)), lambda s: F.struct(F.get(kinds, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    secrets = F.coalesce(named, F.array().cast("array<struct<kind: string, start: int, end: int>>"))
    return rows.withColumn("secrets", secrets).select(*[c for c in documents.columns if c != "secrets"], "secrets")
