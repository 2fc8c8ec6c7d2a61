"""Session helpers: where jobs put intermediate and published tables.

Jobs write only below the shared folder the cluster names in ``spark.checkpoint.dir`` (the same
folder ``DataFrame.checkpoint`` uses), never a machine-local temporary folder. Only a
``local`` master without that setting gets a fresh private folder, as in tests and notebooks.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_SETUP = threading.Lock()
# Most bytes handed to Python at once by jobs on long texts.
BATCH_BYTES = 8 * 1024 * 1024
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one up for local sessions that lack it."""
    with _SETUP:
        return _checkpoint_root(spark)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def limit_batches(spark: SparkSession) -> None:
    """Limit what the session hands to Python at once to ``BATCH_BYTES``, unless it has a limit of its own.

    Otherwise only the number of rows is limited, and 10,000 long texts take hundreds of megabytes in every task, in Spark
    and in Python. The setting stays, since results are computed after the call that describes them.
    """
    if BATCH_CONF not in spark.conf.getAll:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/starmart/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent Spark actions from separate threads and return their results in order.

    Spark schedules jobs submitted from different threads at the same time, so independent
    writes or checks that each leave most executors idle (a small dimension, a one-file
    source) overlap instead of queueing. The first error is raised after all tasks finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
