"""Cuts for fill-in-the-middle training against plain slicing. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm.fill_in_middle import SkipList, fill_in_middle, restored

LINES = re.compile(r"[^\n]*\n|[^\n]+")
TEXTS = ["", None, "\n", "one", "one\n", "a\nb\nc", "\n\n\nx", "é𝒳\r\nñ still\n\n", "has <M> inside\n", "ends with <", "<P", "S>\n<S", "x\n" * 5_000 + "y" * 9_000]


@pytest.mark.parametrize("n", [0, 1, 7, 8, 9, 64, 65, 1_000])
def test_every_rank_is_reached(n):
    rng = random.Random(n)
    widths = [rng.randrange(1, 90) for _ in range(n)]
    index = SkipList(widths)
    assert len(index) == n
    assert [index.offset(r) for r in range(n + 1)] == [sum(widths[:r]) for r in range(n + 1)]


def plain(doc_id, text, seed):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    units, text = LINES.findall(text or ""), text or ""
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    return (len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h4 % 100 < 50 else (len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


def test_rows_equal_plain_slicing_and_come_back(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS * 6)] + [(None, "no\nid\n", "kept"), (3, "same id\nother text", "kept")]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string").withColumn("extra", F.lit(1)), seed=7)
    back = made.withColumn("back", restored(F.col("text"), F.col("form"))).collect()
    assert len(back) == len(rows) and {r.form for r in back} == {"plain", "psm", "spm"}
    for row, (doc_id, text, _) in zip(back, rows, strict=True):
        assert (row.n_lines, row.form, row.prefix_chars, row.middle_chars, row.text) == plain(doc_id, text, 7)
        assert row.back == (text or "") and row.extra == 1


def test_rate_leaves_some_texts_plain(spark):
    rows = [(i, "a\nb\n") for i in range(400)]
    forms = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), rate=25).groupBy("form").count().collect()
    plain_rows = {r.form: r["count"] for r in forms}["plain"]
    assert 250 < plain_rows < 350


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
