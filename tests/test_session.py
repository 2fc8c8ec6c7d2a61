"""Session helpers: checkpoint folder, run folders and concurrent jobs."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.session import BATCH_BYTES, checkpoint_root, limit_batches, run_concurrently, run_folder


def test_run_folders_are_unique_and_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_concurrent_jobs_keep_order_and_raise_errors(spark):
    df = spark.range(100)
    results = run_concurrently([lambda k=k: df.where(df.id < k).count() for k in (10, 20, 30, 40, 50)])
    assert results == [10, 20, 30, 40, 50]

    def boom():
        raise ValueError("failed job")

    with pytest.raises(ValueError, match="failed job"):
        run_concurrently([lambda: df.count(), boom])


def test_command_line_resolves_and_runs_a_query(spark, small_dir, tmp_path):
    from starmart.__main__ import main, resolve
    from starmart.plans import reports

    assert resolve("reports.weekly_arrivals") is reports.weekly_arrivals
    with pytest.raises(SystemExit):
        resolve("weekly_arrivals")
    out = str(tmp_path / "weekly")
    main(["reports.weekly_arrivals", small_dir, "--output", out])
    assert spark.read.parquet(out).count() == reports.weekly_arrivals(spark, small_dir).count()


def test_long_texts_reach_python_in_small_batches(spark):
    limit_batches(spark)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    sizes = texts.mapInPandas(lambda batches: (pd.DataFrame({"n": [b["text"].str.len().sum()]}) for b in batches), "n long")
    found = [r.n for r in sizes.collect()]
    assert sum(found) == 30_000_000 and max(found) <= BATCH_BYTES + 10_000
