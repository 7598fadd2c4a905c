"""Read and write Parquet tables and folders of named tables."""

import re
from collections.abc import Callable, Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from riskframe.runtime import (
    map_concurrently,
    new_intermediate_folder,
    new_scratch_folder,
)
from riskframe.sources import files

TableBuilder = Callable[[], DataFrame]

# Matches characters that could allow path traversal or globbing, and hidden-file prefixes.
_UNSAFE_NAME_PATTERN = re.compile(r"^[._]|[^A-Za-z0-9_.-]")


def validate_overwrite_target(df: DataFrame, path: str) -> None:
    """Raise if ``path`` contains anything other than previous Spark output, or is an input of ``df``."""
    if not files.exists(df.sparkSession, path):
        return
    files.validate_folder_contents(df.sparkSession, path, "part-*")
    target = urlsplit(files.to_absolute_uri(df.sparkSession, path))
    for source in map(urlsplit, df.inputFiles()):
        if source.netloc == target.netloc and f"{source.path}/".startswith(
            f"{target.path}/"
        ):
            raise ValueError(
                f"cannot replace {path} with a result that is computed from it"
            )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any existing table, and return the written table."""
    validate_overwrite_target(df, path)
    df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a wide intermediate result to scratch space, so later passes read only the columns they need."""
    return replace_table(df, new_intermediate_folder(df.sparkSession))


class TableFolder:
    """A folder of tables, each at ``<name>.parquet``. ``root`` defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of table ``name``, escaping unsafe characters so it stays inside this folder."""
        escaped_name = _UNSAFE_NAME_PATTERN.sub(
            lambda match: f"~{match[0].encode().hex()}~", name
        )
        return f"{self.root}/{escaped_name or '~'}.parquet"

    def subfolder(self, name: str) -> str:
        """Return a subfolder path for content other than a Parquet table."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether table ``name`` was completely written."""
        return files.is_finished(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read table ``name`` exactly as it is stored."""
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` and return the written table."""
        return replace_table(df, self.path(name))

    def write_all(self, builders: Mapping[str, TableBuilder]) -> dict[str, DataFrame]:
        """Build and overwrite independent tables concurrently."""
        tables = map_concurrently(
            self.spark, lambda name: self.write(name, builders[name]()), builders
        )
        return dict(zip(builders, tables))

    def read_or_build(self, name: str, builder: TableBuilder) -> DataFrame:
        """Read table ``name``, building and writing it first if it is missing or incomplete."""
        return self.read(name) if self.has(name) else self.write(name, builder())
