"""Link the tool calls of conversations with their results and write them as canonical JSON.

Calls and results meet in a hash join on conversation and call identifier. A call may use the result of another
one by an argument ``{"$result": "<call id>"}``; calls are put into an order in which each stands after those
it uses. Every step is a join over single calls, so the length of a conversation does not matter.
"""

from __future__ import annotations

import json
import re
from math import isfinite

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import checked_broadcast
from starmart.sources.tables import stage

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}


def _reference(value) -> str | None:
    """The call whose result ``value`` stands for."""
    named = value.get("$result") if isinstance(value, dict) and len(value) == 1 else None
    return named if isinstance(named, str) else None


def references(value) -> set[str]:
    """The calls whose results are used anywhere in ``value``."""
    if named := _reference(value):
        return {named}
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return set().union(*map(references, inner))


def violations(value, schema: dict, path: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON schema of ``type``, ``enum``, ``minimum``, ``maximum``, ``pattern``,
    ``required``, ``properties``, ``additionalProperties: false`` and ``items``. References always fit."""
    if _reference(value):
        return []
    allowed = schema.get("type", list(_TYPES))
    types = [allowed] if isinstance(allowed, str) else allowed
    if not any(isinstance(value, _TYPES[t]) and not (isinstance(value, bool) and t in ("integer", "number")) for t in types):
        return [f"{path}: expected {' or '.join(types)}"]
    found = [f"{path}: not one of the listed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            found.append(f"{path}: out of range")
    if isinstance(value, str) and "pattern" in schema and not re.search(schema["pattern"], value):
        found.append(f"{path}: does not match the pattern")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{path}.{k}: missing" for k in schema.get("required", ()) if k not in value]
        if schema.get("additionalProperties") is False:
            found += [f"{path}.{k}: unknown" for k in value if k not in known]
        for k in known.keys() & value.keys():
            found += violations(value[k], known[k], f"{path}.{k}")
    if isinstance(value, list) and "items" in schema:
        for i, v in enumerate(value):
            found += violations(v, schema["items"], f"{path}[{i}]")
    return sorted(found)


def canonical(value) -> str:
    """JSON with sorted keys and without white space, the same text for equal values."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def _number(text: str) -> int | float:
    """Numbers without a fraction are whole, however they are written."""
    value = float(text)
    if not isfinite(value):
        raise ValueError("out of range")
    return int(value) if value.is_integer() else value


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def read_json(text: str):
    """The value of a JSON text. Raises ``ValueError`` for anything else, such as NaN or half of a surrogate pair."""
    value = json.loads(text, parse_float=_number, parse_constant=_no_number)
    canonical(value).encode()
    return value


def _checked(arguments: str | None, schema: str | None) -> tuple[str | None, list[str], list[str]]:
    """Canonical arguments, the calls they use and their faults."""
    try:
        value = read_json(arguments or "")
        found = canonical(value), sorted(references(value))
    except ValueError:
        return None, [], ["$: not JSON"]
    except RecursionError:
        return None, [], ["$: nested too deeply"]
    if schema is None:
        return *found, ["$: unknown tool"]
    try:
        return *found, violations(value, read_json(schema))
    # A schema can be broken in any place and way, and that is no fault of the job.
    except (ValueError, KeyError, TypeError, AttributeError, RecursionError, re.error):
        return *found, ["schema: not valid"]


def _check_all(arguments: pd.Series, schemas: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_checked(a, s) for a, s in zip(arguments, schemas, strict=True)], columns=["arguments", "uses", "faults"])


def _levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 for calls that use no other, else one more than the highest used.
    Calls on a cycle, and those that use them, are left out.

    Each round takes the calls whose last open use was settled in the round before, so the rounds number as many
    as the longest chain of uses, and each reads only the uses that are still open.
    """
    ids = calls.select("conv_id", "call_id")
    uses = calls.select("conv_id", "call_id", F.explode("uses").alias("used"))
    uses = stage(uses.join(ids.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left_semi"), "uses")
    done = ready = stage(ids.join(uses, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(0)), "levels")
    level = 0
    while not uses.isEmpty() and not ready.isEmpty():
        level += 1
        settled = ready.select("conv_id", F.col("call_id").alias("used"))
        left = stage(uses.join(settled, ["conv_id", "used"], "left_anti"), "uses")
        waiting = uses.select("conv_id", "call_id").distinct()
        ready = stage(waiting.join(left, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(level)), "levels")
        done, uses = done.unionByName(ready), left
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call with its result, its place in the order and its canonical JSON.

    ``calls`` has ``conv_id, call_id, turn, name, arguments`` (JSON), ``results`` has ``conv_id, call_id, turn,
    content`` and ``schemas`` has ``name, schema`` (JSON schema of the arguments). Other columns are ignored.
    Returns ``conv_id, call_id, turn, level, status, faults, message``. Sorting a conversation by ``level, turn,
    call_id`` puts every call after the calls it uses. ``status`` is the first that holds of

    * ``cyclic``: the call uses its own result, directly or through others; its level is NULL,
    * ``invalid``: the arguments are no JSON or nested too deeply, break the schema or belong to an unknown tool, the schema is
      not valid, or a call that they use does not exist; ``faults`` lists where,
    * ``unanswered``: there is no result,
    * ``ok``.

    Of calls that repeat an identifier within a conversation the earliest counts, and so it is with results
    and with schemas of one name. Calls without a conversation or an identifier are left out, and results
    without a call have nothing to be linked to.
    """
    key = ["conv_id", "call_id"]
    check = F.pandas_udf(_check_all, "arguments string, uses array<string>, faults array<string>")
    first = F.min(F.struct("turn", "name", "arguments")).alias("c")
    calls = calls.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()).groupBy(*key).agg(first).select(*key, "c.*")
    answers = results.groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("answer"))
    known = checked_broadcast(schemas.where("schema is not null").groupBy("name").agg(F.min("schema").alias("schema")))
    checked = calls.join(known, "name", "left").withColumn("checked", check("arguments", "schema"))
    checked = stage(checked.select(*key, "turn", "name", "checked.*"), "tool-calls")

    used = checked.select("conv_id", "call_id", F.explode("uses").alias("used"))
    absent = used.join(checked.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"], "left_anti")
    absent = absent.groupBy(*key).agg(F.array_sort(F.collect_set(F.concat(F.lit("$: no call "), "used"))).alias("absent"))

    linked = checked.join(_levels(checked), key, "left").join(answers, key, "left").join(absent, key, "left")
    faults = F.concat("faults", F.coalesce("absent", F.array().cast("array<string>")))
    status = F.when(F.col("level").isNull(), "cyclic").when(F.size("faults") > 0, "invalid").when(F.col("answer").isNull(), "unanswered").otherwise("ok")

    @F.pandas_udf("string")
    def message(ids: pd.Series, names: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.Series:
        rows = zip(ids, names, arguments, contents, strict=True)
        # The arguments are canonical already, and the keys are in order.
        return pd.Series([f'{{"arguments":{a or "null"},"id":{canonical(i)},"name":{canonical(n)},"result":{canonical(c)}}}' for i, n, a, c in rows], dtype=object)

    return linked.withColumn("faults", faults).select(
        *key, "turn", "level", status.alias("status"), "faults", message("call_id", "name", "arguments", "answer.content").alias("message"))
