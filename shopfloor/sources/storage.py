"""Shared storage locations and table writes.

Intermediate results that must not be recomputed (globally ordered frames)
go to the cluster's checkpoint folder, ``spark.checkpoint.dir``.  Job outputs
go under an output root given by the caller or, when none is given, under a
fresh folder inside that shared checkpoint folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.shopfloor.output.dir"
T = TypeVar("T")
log = logging.getLogger("shopfloor")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it from the config.

    The cluster names a shared folder in ``spark.checkpoint.dir``.  Only a
    local-mode session with no such setting (a test or a laptop run) gets a
    private temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session: the server's setting applies.
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="shopfloor-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession, name: str) -> str:
    """The output folder of the job called ``name``.

    Under ``spark.shopfloor.output.dir``, when set, each job has one folder, and a
    new run replaces the earlier result.  Otherwise every run gets a new folder
    in the shared checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return f"{configured.rstrip('/')}/{name}"
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/shopfloor-{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> None:
    """Drop-and-recreate write of ``df`` as Parquet at ``path``.

    Static overwrite removes every old file under the path, including stale
    partitions of an earlier, differently partitioned table.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def report_count(df: DataFrame, name: str) -> int:
    """Log and return the row count of a stored table (a load check)."""
    n = df.count()
    log.info("%s: %d rows", name, n)
    return n


def run_concurrently(actions: dict[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    """Run independent Spark actions (each a separate job) at the same time.

    Each action is submitted from its own thread, so the scheduler can run
    the jobs' tasks side by side instead of leaving cores idle between
    small jobs.  Results come back by name; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        return {name: f.result() for name, f in futures.items()}
