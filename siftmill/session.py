"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock, RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings only reduce run time and memory use; they do not affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SQL_DEFAULTS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_CONCURRENT_JOBS = 10
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``.

    :data:`SQL_DEFAULTS` apply only to keys not already set by the cluster or ``settings``.
    """
    builder = SparkSession.builder.appName("siftmill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="siftmill-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for this application under the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_shared_folder(spark)}/siftmill-{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate lineage with a checkpoint that survives executor loss."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet staging table and read them back.

    Unlike a checkpoint, the table has size statistics, which Spark uses to plan broadcast joins,
    and it supports column pruning in later steps.
    """
    path = scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    write: Callable[[DataFrame], object], rows: DataFrame, *agg_exprs: str
) -> tuple:
    """Return the result of ``write(rows)`` followed by the values of the SQL ``agg_exprs``.

    Metrics are collected in the same pass, so ``write`` must compute all rows before it returns.
    """
    observation = Observation()
    result = write(
        rows.observe(observation, *(expr(sql).alias(sql) for sql in agg_exprs))
    )
    metrics = observation.get
    return result, *(metrics[sql] for sql in agg_exprs)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any thread is in this context, unless set by the user."""
    with _shuffle_cleanup_lock:
        owns_setting = (
            _shuffle_cleanup_refcounts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if owns_setting:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_refcounts[spark] -= 1
                if not _shuffle_cleanup_refcounts[spark]:
                    del _shuffle_cleanup_refcounts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that the Spark jobs run concurrently.

    Waits for all items to finish, then raises the first exception in input order, if any.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def once_each(compute: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize ``compute``. Concurrent calls with the same arguments wait for one computation."""
    cached_compute, locks = cache(compute), {}

    def wrapper(*args: Hashable) -> Result:
        with locks.setdefault(args, RLock()):
            return cached_compute(*args)

    return wrapper


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)
