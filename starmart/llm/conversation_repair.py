"""Repair the order of roles in conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn. Turns can be
kept, given another role, deleted or inserted. The cheapest edits follow from a dynamic program over four states:
nothing yet, after a system, a user or an assistant turn. Going backward it keeps the costs of the states only at
the ends of blocks about as long as the square root of the conversation. Going forward it computes the costs within
one block again and takes the first letter, in ASCII order, among the edits that still lead to the least cost.

The program reads one letter per turn. Texts stay where they are and meet their edits again turn by turn, so a
conversation that holds a third of all turns is sorted, checked and rewritten by many tasks. Only its letters come
together, as they do in its line of edits anyway.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate
from math import inf, isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import stage

WHITE_SPACE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# A turn's letter stands for its initial, and for its fault within that: sound, truncated, blank or duplicate.
INITIALS, FAULTS = "-sua", 4
_LETTERS = "".join(chr(ord("a") + i) for i in range(len(INITIALS) * FAULTS))
_TO_INITIAL = str.maketrans({c: INITIALS[i // FAULTS] for i, c in enumerate(_LETTERS)})

# The state after a new user or assistant turn, whichever may follow each state, and the letter of that role.
_FOLLOWS, _ROLE = (2, 2, 3, 2), "uuau"
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def _choices(letter: int, state: int) -> tuple[tuple[str, float, int], ...]:
    """``(step, cost, next state)`` of each way to treat a turn, in ASCII order of their audit letters."""
    initial, fault = INITIALS[letter // FAULTS], letter % FAULTS
    ways = [("D", DELETE, state)]
    if fault < 2:
        extra = TRUNCATED * fault
        if (state, initial) in _KEPT:
            ways.append(("K", extra, _KEPT[state, initial]))
        ways.append((_ROLE[state].upper(), REROLE + extra, _FOLLOWS[state]))
    return tuple(ways)


_WAYS = {c: tuple(_choices(i, state) for state in range(4)) for i, c in enumerate(_LETTERS)}
Costs = tuple[float, float, float, float]


def _with_inserts(c: Costs) -> Costs:
    """The costs of the four states when new turns may come first; more than two never pay."""
    user, assistant = min(c[2], INSERT + c[3]), min(c[3], INSERT + c[2])
    return min(c[0], INSERT + user), min(c[1], INSERT + user), user, assistant


_END = _with_inserts((0, inf, inf, 0))


def _before(letter: str, after: Costs) -> Costs:
    return _with_inserts(tuple(min(cost + after[to] for _, cost, to in ways) for ways in _WAYS[letter]))


def cheapest_edits(letters: str) -> tuple[int, list[str]]:
    """The least cost, and the steps at each turn.

    Steps are ``D`` (delete), ``K`` (keep), ``U`` and ``A`` (make it a user or assistant turn), after ``u`` and ``a``
    for turns inserted before it. Turns inserted at the end follow the last step. As audit letters (see :func:`audit`) they
    are the first in ASCII order among the cheapest edits.
    """
    n = len(letters)
    size = isqrt(n) + 1
    blocks = [letters[i:i + size] for i in range(0, n, size)]
    ends, costs = [], _END
    for block in reversed(blocks):
        ends.append(costs)
        for letter in reversed(block):
            costs = _before(letter, costs)
    steps, state, least = [], 0, costs[0]
    for block in blocks:
        inside = list(accumulate(reversed(block), lambda c, letter: _before(letter, c), initial=ends.pop()))[::-1]
        for i, letter in enumerate(block):
            here, after, inserted = inside[i], inside[i + 1], ""
            while True:
                tight = [(step, to) for step, cost, to in _WAYS[letter][state] if cost + after[to] == here[state]]
                if (not tight or tight[0][0] != "D") and INSERT + here[_FOLLOWS[state]] == here[state]:
                    inserted, state = inserted + _ROLE[state], _FOLLOWS[state]
                    continue
                step, state = tight[0]
                steps.append(inserted + step)
                break
    while _END[state]:
        steps[-1], state = steps[-1] + _ROLE[state], _FOLLOWS[state]
    return int(least), steps


def audit(steps: Column) -> Column:
    """Edits as letters: ``D`` delete, ``I`` insert, ``K`` keep, ``R`` give another role."""
    return F.translate(steps, "uaUA", "IIRR")


def _repair(parts: pd.Series) -> pd.DataFrame:
    rows = []
    for letters in parts:
        whole = "".join(letters)
        initials = whole.translate(_TO_INITIAL)
        cost, steps = cheapest_edits(whole)
        ends = list(accumulate(map(len, letters), initial=0))
        rows.append((cost, len(whole) - 1 - sum(map(initials.count, ("su", "ua", "au"))), ["".join(steps[a:b]) for a, b in zip(ends, ends[1:], strict=False)]))
    return pd.DataFrame(rows, columns=["cost", "illegal", "steps"])


def _faults(ordered: DataFrame) -> DataFrame:
    """``conv_id, place, fault, initial`` of each turn; ``fault`` is 0 to 3 as in the letters."""
    same = [F.xxhash64(F.lit(salt), F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.col("conv_id").isNull(), "role", "text") for salt in (1, 2)]
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    turns = ordered.select("conv_id", "place", same[0].alias("a"), same[1].alias("b"), last.alias("last"), F.left("role", F.lit(1)).alias("initial"))
    # Only turns that a conversation repeats are looked up, not every turn.
    repeated = turns.groupBy("a", "b").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = turns.join(repeated, ["a", "b"], "left")
    fault = F.when(F.col("last") == "", 2).when(F.col("place") > F.col("first"), 3).when(F.col("last").isin(*".!?"), 0).otherwise(1)
    return found.select("conv_id", "place", fault.alias("fault"), "initial")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation and repair the order of its roles.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. The turns of a conversation are taken
    by ``turn`` (missing ones first), then ``role`` and ``text``. Missing roles and texts count as empty, and turns
    without a ``conv_id`` make one conversation. Returns two tables:

    * ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` for each conversation: turn numbers
      missing between its first and last, turns whose first fault is to hold only white space, to repeat role and
      text of an earlier turn or not to end in a full stop, question or exclamation mark, neighbouring roles that
      no sound conversation has, and the cheapest edits (see :func:`audit`),
    * ``conv_id, place, part, role, text`` for each turn after the repair, to be read by ``place`` and ``part``.

    Keeping a turn is free, another role costs 1, deleting 2, inserting an empty turn 5, and a truncated turn that
    stays adds 5. Blank and duplicate turns are always deleted, so a conversation can end without any turn.
    """
    held = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], F.monotonically_increasing_id().alias("_row"))
    # The row number lets equal turns be spread over tasks, and ids given in sorted order are places.
    ordered = held.orderBy(F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "text", "_row").drop("_row")
    ordered = stage(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")

    letter = F.lit(ord("a")) + F.greatest(F.instr(F.lit(INITIALS), F.col("initial")) - 1, F.lit(0)) * F.when(F.col("initial") == "", 0).otherwise(FAULTS) + F.col("fault")
    lettered = _faults(ordered).withColumn("letter", F.char(letter))
    # Places count on within a task of the sort, so these parts are as bounded as the tasks were.
    part = F.shiftright("place", 33).alias("part")
    sums = [F.count_if(F.col("fault") == i).alias(name) for i, name in ((2, "blank"), (3, "duplicate"), (1, "truncated"))]
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "")
    parts = lettered.groupBy("conv_id", part).agg(F.min("place").alias("start"), letters.alias("letters"), *sums)
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "letters"))).alias("parts"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    repair = F.pandas_udf(_repair, "cost long, illegal long, steps array<string>")
    repaired = stage(whole.withColumn("repair", repair("parts.letters")), "repaired-conversations")

    spans = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    report = repaired.alias("r").join(spans.alias("s"), F.col("r.conv_id").eqNullSafe(F.col("s.conv_id"))).select(
        "r.conv_id", F.coalesce("s.gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "repair.illegal", "repair.cost",
        audit(F.array_join("repair.steps", "")).alias("audit"))
    return report, _apply(ordered, repaired)


def _apply(ordered: DataFrame, repaired: DataFrame) -> DataFrame:
    """The turns after the steps of ``repaired``."""
    pieces = repaired.select(F.explode(F.arrays_zip(F.col("parts.start").alias("start"), F.col("repair.steps").alias("steps"))).alias("p")).select("p.*")
    at_turn = F.regexp_extract_all("steps", F.lit("[ua]*[DKUA](?:[ua]+$)?"), F.lit(0))
    steps = pieces.select("start", F.posexplode(at_turn).alias("at", "step")).select((F.col("start") + F.col("at")).alias("place"), "step")

    def inserted(pattern: str) -> Column:
        new = F.filter(F.split(F.regexp_extract("step", pattern, 0), ""), lambda c: c != "")
        return F.transform(new, lambda c: F.struct(F.when(c == "u", "user").otherwise("assistant").alias("role"), F.lit("").alias("text")))

    way = F.regexp_extract("step", "[DKUA]", 0)
    own = F.struct(F.when(way == "U", "user").when(way == "A", "assistant").otherwise(F.col("role")).alias("role"), F.col("text"))
    made = F.concat(inserted("^[ua]*"), F.filter(F.array(own), lambda _: way != "D"), inserted("[ua]*$"))
    return ordered.join(steps, "place").select("conv_id", "place", F.posexplode(made).alias("part", "t")).select("conv_id", "place", "part", "t.*")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256``: the digest of each conversation's ``role:text`` turns, joined by line feeds.

    ``turns`` is the second table of :func:`repair_conversations`. The digest is carried on from turn to turn, so
    a task never holds a conversation, however long it is.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if running is None or conv_id != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield _digest_rows(done, batch.schema.field(0).type)
        if running is not None:
            yield _digest_rows([(current, running.hexdigest())], batch.schema.field(0).type)

    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "role", "text")
    return sorted_turns.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _digest_rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], id_type), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
