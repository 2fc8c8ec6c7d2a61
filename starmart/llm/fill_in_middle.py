"""Rearrange texts so that a model learns to fill in a missing middle part.

A text is cut at two line ends into a prefix, a middle and a suffix. Cuts are drawn as ranks among its lines and
needed as places among its characters. An indexable skip list leads from one to the other: each link of a lane says
how many lines and how many code points it passes, and upper lanes pass more at once. Going down by the sums of
these widths reaches a rank exactly, after a few links however long the text is (Pugh, "A Skip List Cookbook", 1990).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Links of one lane that a link of the lane above passes.
FAN = 8
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class SkipList:
    """Finds the code point at which the unit of a rank begins. ``lanes`` go from single units to the fewest links;
    each link is ``(units, code points)``."""

    def __init__(self, widths: list[int]):
        self.lanes = [[(1, w) for w in widths]]
        while len(lane := self.lanes[-1]) > FAN:
            parts = [lane[i:i + FAN] for i in range(0, len(lane), FAN)]
            self.lanes.append([(sum(u for u, _ in p), sum(c for _, c in p)) for p in parts])

    def __len__(self) -> int:
        return len(self.lanes[0])

    def offset(self, rank: int) -> int:
        """The code points before the unit of ``rank``, counted from 0; all of them if there is no such unit."""
        link = chars = 0
        for lane in reversed(self.lanes):
            while link < len(lane) and lane[link][0] <= rank:
                rank -= lane[link][0]
                chars += lane[link][1]
                link += 1
            link *= FAN
        return chars


def line_widths(text: str) -> list[int]:
    """Code points of each line with its line feed."""
    *lines, rest = text.split("\n")
    return [len(line) + 1 for line in lines] + [len(rest)] * bool(rest)


def rearranged(text: str, draws: tuple[int, int, int, int], rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """``(lines, form, prefix_chars, middle_chars, output)`` of one text."""
    lines = SkipList(line_widths(text))
    first, second, apply, order = draws
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or apply % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = (lines.offset(rank) for rank in sorted((first % (len(lines) + 1), second % (len(lines) + 1))))
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    if order % 100 < suffix_first:
        return len(lines), "spm", a, b - a, suffix + prefix + middle
    return len(lines), "psm", a, b - a, prefix + suffix + middle


def original(output: str | None, form: str | None) -> str | None:
    """The text that was rearranged to ``output``."""
    if output is None or form == "plain":
        return output
    second = PREFIX if form == "spm" else SUFFIX
    one, rest = output[len(PREFIX):].split(second)
    two, middle = rest.split(MIDDLE)
    return two + middle + one if form == "spm" else one + middle + two


def draws(seed: int, doc_id: Column) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(documents: DataFrame, seed: int = 0, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearrange ``text`` and add ``n_lines, form, prefix_chars, middle_chars``.

    ``rate`` percent of the documents are rearranged, and ``suffix_first`` percent of these as suffix, prefix, middle
    (``spm``), the others as prefix, suffix, middle (``psm``). Each part follows a mark of its own. ``plain`` texts stay as
    they are and have no parts; empty texts and those that hold a mark always do. Parts can be empty.

    All rows and other columns stay (columns of the new names are replaced). Missing texts count as empty. Equal ids
    draw equal numbers, and so do all rows without an id. See :func:`restored` for the way back.
    """

    @F.pandas_udf("n_lines long, form string, prefix_chars long, middle_chars long, text string")
    def cut(texts: pd.Series, a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.DataFrame:
        rows = [rearranged(t or "", numbers, rate, suffix_first) for t, *numbers in zip(texts, a, b, c, d, strict=True)]
        made = pd.DataFrame(rows, columns=["n_lines", "form", "prefix_chars", "middle_chars", "text"])
        return made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    made = documents.withColumn("text", cut("text", *draws(seed, F.col("doc_id"))))
    return made.withColumns({c: F.col(f"text.{c}") for c in ("n_lines", "form", "prefix_chars", "middle_chars", "text")})


def restored(text: Column, form: Column) -> Column:
    """The text as it was before :func:`fill_in_middle`."""

    @F.pandas_udf("string")
    def back(texts: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([original(t, f) for t, f in zip(texts, forms, strict=True)], dtype=object)

    return back(text, form)
