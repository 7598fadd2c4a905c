"""Open file streams and run them with checkpointing, so that no data is lost on restart."""

import re
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.cleaning import nan_to_null
from riskframe.runtime import cached
from riskframe.sources import files
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.schemas import STREAM_SCHEMAS
from riskframe.sources.tables import TableFolder, replace_table

# The checkpoint is stored inside the output table's folder, so the two are always kept or moved together.
PROGRESS_FOLDER = "_progress"

# Use RocksDB to keep per-applicant state off the JVM heap. Explicit session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = threading.Lock()

BatchTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    By default the stream processes all available files and stops, which suits scheduled runs. With an
    ``interval`` such as ``"1 minute"`` it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def open_stream(spark: SparkSession, source: str, table: str, pace: Pace) -> DataFrame:
    """Read a raw table, either a single file or a growing folder, as a stream with NaN converted to null."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[table])
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # The file source accepts a single file only when the path is a glob pattern.
    folder, _, name = TableFolder(spark, source).path(table).rpartition("/")
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    return nan_to_null(reader.parquet(f"{escaped_folder}/{{{name}}}"))


@contextmanager
def _apply_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply unset ``STATE_STORE_SETTINGS`` while a starting query clones the session."""
    with _START_LOCK:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _for_each_batch(
    stream: DataFrame,
    transform: BatchTransform,
    write_batch: Callable[[DataFrame, int], None],
    output_path: str,
    pace: Pace,
) -> None:
    """Apply ``transform`` to each micro-batch and pass the result to ``write_batch``. Batches may be replayed."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Cache the batch because a transform may read it several times.
        with nullcontext(batch) if transform is _identity else cached(batch) as df:
            write_batch(transform(df), batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_state_store_settings(stream.sparkSession):
        query = writer.option(
            "checkpointLocation", f"{output_path}/{PROGRESS_FOLDER}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _create_empty_result(stream: DataFrame, transform: BatchTransform) -> DataFrame:
    """Return the empty result for a stream that has had no input yet."""
    return transform(stream.sparkSession.createDataFrame([], stream.schema))


def _identity(batch: DataFrame) -> DataFrame:
    return batch


def append_to_log(
    stream: DataFrame, path: str, pace: Pace, transform: BatchTransform = _identity
) -> DataFrame:
    """Append each transformed micro-batch to the table at ``path``, and return the table.

    Each batch overwrites its own partition, so replaying a batch is idempotent.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, f"{path}/batch={batch_id}")

    _for_each_batch(stream, transform, write_batch, path, pace)
    if files.list_child_names(stream.sparkSession, path) == [PROGRESS_FOLDER]:
        return _create_empty_result(stream, transform)
    return stream.sparkSession.read.parquet(path).drop("batch")


def upsert_stream(
    stream: DataFrame,
    table: KeyedTable,
    pace: Pace,
    transform: BatchTransform = _identity,
) -> DataFrame:
    """Upsert each transformed micro-batch, one row per key, into ``table`` and return its contents."""
    _for_each_batch(stream, transform, table.upsert, table.folder, pace)
    return table.read() if table.exists() else _create_empty_result(stream, transform)
