"""Intermediate tables in shared storage. They truncate lineage and survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from riskframe.runtime import remove_scratch_folder, new_scratch_folder

# Keep row groups small even if individual rows are large, to bound writer and reader memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def _write(df: DataFrame, path: str, bucket_by: str | None) -> DataFrame:
    spark = df.sparkSession
    writer = df.write.format("parquet").options(path=path, **_PARQUET_OPTIONS)
    with _enable_shuffle_cleanup(spark):
        if bucket_by is None:
            writer.save()
            return spark.read.schema(df.schema).parquet(path)
        table_name = f"riskframe_{uuid.uuid4().hex}"
        writer.bucketBy(
            int(spark.conf.get("spark.sql.shuffle.partitions")), bucket_by
        ).saveAsTable(table_name)
    # Bucketing requires a catalog table. After the drop, the DataFrame keeps the bucket spec and the files remain.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def store(df: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Materialize ``df`` to a table that is retained, because a job's lazy result reads from it.

    A table with ``bucket_by`` needs no shuffle to be joined or grouped on that column.
    """
    return _write(df, new_scratch_folder(df.sparkSession), bucket_by)


class Scratch:
    """Context manager for temporary tables, written to a new folder that is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_folder(spark)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        remove_scratch_folder(self._spark, self._folder)

    def new_path(self) -> str:
        """Return an unused path in the temporary folder."""
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, df: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Materialize ``df`` like the module-level ``store``, but to a table that is deleted on exit."""
        return _write(df, self.new_path(), bucket_by)
