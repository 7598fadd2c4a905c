"""Spark runtime helpers for shared scratch space, caching, bounded collects and concurrent actions."""

import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_intermediate_paths: ContextVar[list[str]] = ContextVar("intermediates")

_cache_reservations: list[int] = []
_cache_released = threading.Condition()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="riskframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/riskframe-{uuid.uuid4().hex}"


def remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``. Use only for scratch folders created and written by this run."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).delete(hadoop_path, True)


def new_intermediate_folder(spark: SparkSession) -> str:
    """Return a ``new_scratch_folder`` path that is deleted when an enclosing ``releases_intermediates`` job ends."""
    folder = new_scratch_folder(spark)
    _intermediate_paths.get([]).append(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    rdd = checkpointed_df._jdf.queryExecution().logical().rdd()
    _intermediate_paths.get([]).append(rdd.getCheckpointFile().get())
    # coalesce(1) tells the planner that the result is a single partition, which avoids downstream shuffles.
    return (
        checkpointed_df.coalesce(1) if rdd.getNumPartitions() == 1 else checkpointed_df
    )


def releases_intermediates(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its intermediate data on exit. Its result must read only from stored tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        token = _intermediate_paths.set(created_paths := [])
        try:
            return job(spark, *args, **kwargs)
        finally:
            _intermediate_paths.reset(token)
            for folder in created_paths:
                remove_scratch_folder(spark, folder)

    return wrapper


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_cache_capacity(spark: SparkSession) -> int:
    """Return the total on-heap storage memory across all executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    capacities = sorted(executor.totalOnHeapStorageMemory() for executor in executors)
    # The list includes the driver, which caches data only if it is the sole entry. Assumes equally sized executors.
    return (
        capacities[(len(capacities) - 1) // 2] * max(len(capacities) - 1, 1)
        if capacities
        else 0
    )


@contextmanager
def cache_room(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve ``size`` bytes of cache, blocking until they fit or there are no other reservations."""
    with _cache_released:
        _cache_released.wait_for(
            lambda: not _cache_reservations
            or sum(_cache_reservations) + size <= get_cache_capacity(spark)
        )
        _cache_reservations.append(size)
    try:
        yield
    finally:
        with _cache_released:
            _cache_reservations.remove(size)
            _cache_released.notify_all()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}, but found more")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    checkpointed_df = checkpoint(df)
    return (
        checkpointed_df.hint("broadcast")
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of metadata or model parameters whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func``, which submits Spark jobs, to ``items`` in a thread pool and return results in input order.

    The jobs inherit the caller's job group and scheduler pool, so they are cancelled with it. A
    failure or an interrupt also cancels the work on the other items.
    """
    sc = spark.sparkContext
    tag = f"riskframe-{uuid.uuid4().hex}"

    def run_with_job_tag(item: Item) -> Result:
        sc.addJobTag(tag)
        return func(item)

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_with_job_tag),
                item,
            )
            for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
            while any(future.running() for future in futures):
                sc.cancelJobsWithTag(tag)
                time.sleep(0.1)
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
