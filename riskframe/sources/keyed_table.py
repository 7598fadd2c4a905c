"""Upserts on immutable Parquet files.

Every write goes to a new versioned folder and is visible only once Spark has committed it, so an
interrupted write leaves the previous version readable. Rows are hash-partitioned by key into buckets.
For each bucket that it touches, a folder holds either a delta of changed rows or a full snapshot.
Superseded files are left to the storage retention policy, because a reader may still use them.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sqltext import assign, ident
from riskframe.operators.reshaping import latest_per_key, union_all
from riskframe.sources import files

_BUCKET_COLUMN = "bucket_of_key"
_WRITE_NAME_PATTERN = re.compile(r"\d{10}-(changes|whole)")


class KeyedTable:
    """A merge-on-read table with one row per ``key``.

    Rows with the same key are deduplicated by keeping the greatest ``recency`` values, with nulls
    treated as oldest and ties broken by the latest write. An upsert writes a delta, then compacts
    some of the buckets that have more than ``max_pending`` pending deltas. ``buckets`` must stay the
    same for the lifetime of a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        recency: Sequence[str] = (),
        max_pending: int = 16,
        buckets: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.key = key
        self.recency = tuple(recency)
        self.max_pending = max_pending
        self.buckets = buckets
        self._committed: dict[str, list[str]] = {}

    def exists(self) -> bool:
        """Return whether any row has been committed."""
        return bool(self._live_pieces())

    def read(self) -> DataFrame:
        """Read the latest committed version. Buckets without pending deltas are not shuffled."""
        bucket_paths = self._live_pieces().values()
        if not bucket_paths:
            raise FileNotFoundError(f"no table has been stored at {self.folder}")
        compacted_paths = [paths[0] for paths in bucket_paths if len(paths) == 1]
        pending_buckets = [paths for paths in bucket_paths if len(paths) > 1]
        dfs = [self.spark.read.parquet(*compacted_paths)] if compacted_paths else []
        return union_all(
            [*dfs, self._winners(pending_buckets)] if pending_buckets else dfs
        )

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes``, one row per key, as ``version``, which defaults to the next version.

        Versions must increase. An already committed version is skipped, which makes this idempotent
        under ``foreachBatch``: Spark replays the last micro-batch after a failure.
        """
        latest_version = max((int(name[:10]) for name in self._writes()), default=-1)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            # A stateful stream commits its state only if the batch is consumed.
            changes.write.format("noop").mode("append").save()
            return
        self._write(changes, version, "changes")
        buckets_to_compact = [
            paths
            for paths in self._live_pieces().values()
            if len(paths) - 1 > self.max_pending
        ]
        if buckets_to_compact:
            # Compacting this many buckets per write keeps up even if every upsert touches every bucket.
            compaction_limit = math.ceil(self.buckets / (self.max_pending + 1))
            self._write(
                self._winners(sorted(buckets_to_compact, key=len)[-compaction_limit:]),
                version,
                "whole",
            )

    def _write(self, df: DataFrame, version: int, write_type: str) -> None:
        path = f"{self.folder}/{version:010d}-{write_type}"
        files.validate_folder_contents(self.spark, path, f"{_BUCKET_COLUMN}=*")
        bucketed_df = assign(
            df, **{_BUCKET_COLUMN: f"pmod(xxhash64({ident(self.key)}), {self.buckets})"}
        )
        writer = bucketed_df.hint("rebalance", _BUCKET_COLUMN).write.options(
            partitionOverwriteMode="static", **files.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(path, mode="overwrite", partitionBy=_BUCKET_COLUMN)

    def _writes(self) -> dict[str, list[str]]:
        """Return the buckets in each committed write. Commits are immutable, so their listings are cached."""
        for name in filter(
            _WRITE_NAME_PATTERN.fullmatch,
            files.list_child_names(self.spark, self.folder),
        ):
            if name not in self._committed and files.is_finished(
                self.spark, path := f"{self.folder}/{name}"
            ):
                self._committed[name] = [
                    child
                    for child in files.list_child_names(self.spark, path)
                    if child.startswith(_BUCKET_COLUMN)
                ]
        return self._committed

    def _live_pieces(self) -> dict[str, list[str]]:
        """Return each bucket's committed paths, newest first, back to its latest full snapshot."""
        paths_by_bucket = defaultdict(list)
        snapshot_buckets = set()
        for name, buckets in sorted(self._writes().items(), reverse=True):
            for bucket in sorted(set(buckets) - snapshot_buckets):
                paths_by_bucket[bucket].append(f"{self.folder}/{name}/{bucket}")
            snapshot_buckets.update(buckets if name.endswith("whole") else ())
        return paths_by_bucket

    def _winners(self, buckets: Iterable[Sequence[str]]) -> DataFrame:
        df = self.spark.read.parquet(*(path for paths in buckets for path in paths))
        versioned_df = assign(
            df, _version="bigint(left(split_part(_metadata.file_path, '/', -3), 10))"
        )
        return latest_per_key(versioned_df, self.key, [*self.recency, "_version"]).drop(
            "_version"
        )
