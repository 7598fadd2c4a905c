"""A globally sorted capture index, built with an external merge sort.

Tasks sort bounded runs of captures by URL key and timestamp, split them at shared range boundaries and
materialise them. The runs of each range are then merged with a loser tree. The boundaries are full
sort keys, so even the captures of a single URL can span many ranges.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.llm.arrays import (
    deserialize_batch,
    coalesce_batches,
    run_offsets,
    serialize_batch,
)
from riskframe.sources.scratch import store

Item = TypeVar("Item")

SORT_KEY = ("url_key", "timestamp", "archive", "offset")

_RUN_BYTES = 16 << 20
_SAMPLES_PER_RANGE = 32
_RUN_SCHEMA = "range bigint, captures bigint, continuing bigint, run binary"


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with one comparison per tree level and item. Ties are emitted in run order.

    Each internal node stores the run that lost the comparison at that node, so advancing the winning
    run only repeats the comparisons on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    exhausted = object()
    heads = [next(iterator, exhausted) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(i: int, j: int) -> bool:
        if heads[i] is exhausted or heads[j] is exhausted:
            return heads[j] is exhausted
        return not heads[j] < heads[i] if i < j else heads[i] < heads[j]

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (left, right) if sorts_before(left, right) else (right, left)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not exhausted:
        yield heads[winner]
        heads[winner], node = (
            next(iterators[winner], exhausted),
            (num_runs + winner) // 2,
        )
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def url_key(url: str) -> Column:
    """A lower-case key under which a site's pages sort together, such as ``org,example)/a?x=1&y=2``.

    The host's labels are reversed and the query's arguments sorted. The scheme, the user, a leading
    ``www``, a default port and the fragment are dropped. A URL without ``://`` is its own key.
    """
    lower_url = F.lower(F.coalesce(url, F.lit("")))
    pattern = r"://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)([^/?#]*)/?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        F.regexp_extract(lower_url, pattern, group) for group in range(1, 5)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    base_key = F.concat(
        reversed_host,
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")/"),
        path,
    )
    sorted_query = F.when(
        query != "", F.array_join(F.sort_array(F.split(query, "&")), "&")
    )
    return F.when(
        lower_url.contains("://"), F.concat_ws("?", base_key, sorted_query)
    ).otherwise(lower_url)


def _sort_columns(run: pa.RecordBatch) -> list[list]:
    """Return the ``SORT_KEY`` columns as lists, with the timestamp in microseconds."""
    return [
        (run[name].cast(pa.int64()) if name == "timestamp" else run[name]).to_pylist()
        for name in SORT_KEY
    ]


def _sample_range_boundaries(captures: DataFrame, range_rows: int) -> list[tuple]:
    """Return sort keys that split the captures into ranges of about ``range_rows`` rows.

    A few keys per range are sampled, then sorted and downsampled on the executors, so only the
    boundaries are collected to the driver.
    """
    sample_interval = max(range_rows // _SAMPLES_PER_RANGE, 1)
    sampled = captures.where(F.pmod(F.xxhash64(*SORT_KEY), F.lit(sample_interval)) == 0)
    keys = sampled.withColumn("timestamp", F.unix_micros("timestamp")).select(*SORT_KEY)
    row_index = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    indexed = (
        keys.repartitionByRange(*SORT_KEY)
        .sortWithinPartitions(*SORT_KEY)
        .withColumn("place", row_index)
    )
    return sorted(
        map(
            tuple,
            indexed.where(F.col("place") % (range_rows // sample_interval) == 0)
            .drop("place")
            .collect(),
        )
    )


def _build_sorted_runs(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sort batches into runs and emit one serialised segment per run and range.

    ``continuing`` counts the segment's captures that have the URL key of the next range's boundary.
    """
    boundaries = shared.value
    for block in coalesce_batches(batches, _RUN_BYTES):
        run = block.sort_by([(name, "ascending") for name in SORT_KEY])
        keys, segments = list(zip(*_sort_columns(run))), []
        first_range, last_range = bisect_right(boundaries, keys[0]), bisect_right(
            boundaries, keys[-1]
        )
        offsets = [
            0,
            *(
                bisect_left(keys, boundary)
                for boundary in boundaries[first_range:last_range]
            ),
            len(keys),
        ]
        for range_id, (start, stop) in enumerate(pairwise(offsets), first_range):
            if start < stop:
                tail = (
                    bisect_left(keys, boundaries[range_id][:1], start, stop)
                    if range_id < len(boundaries)
                    else stop
                )
                segments.append(
                    (
                        range_id,
                        stop - start,
                        stop - tail,
                        serialize_batch(run[start:stop]),
                    )
                )
        yield pa.record_batch(
            list(zip(*segments)), ["range", "captures", "continuing", "run"]
        )


def _compute_range_offsets(
    runs: DataFrame, boundaries: Sequence[tuple]
) -> list[tuple[int, str | None, int]]:
    """Return each range's global row offset, boundary URL key, and that URL's capture count in earlier ranges."""
    totals = {
        row[0]: row[1:]
        for row in runs.groupBy("range").sum("captures", "continuing").collect()
    }
    offsets = [(0, None, 0)]
    for range_id, (url, *_) in enumerate(boundaries):
        (num_captures, num_continuing), (row_offset, prev_url, url_offset) = (
            totals.get(range_id, (0, 0)),
            offsets[-1],
        )
        offsets.append(
            (
                row_offset + num_captures,
                url,
                num_continuing + url_offset * (url == prev_url),
            )
        )
    return offsets


def _merge_range(
    blobs: pa.ChunkedArray, row_offset: int, boundary_url: str | None, url_offset: int
) -> pa.Table:
    runs = [deserialize_batch(blob) for blob in blobs]
    row_numbers = count()
    merged = loser_tree_merge(
        [list(zip(*_sort_columns(run), row_numbers)) for run in runs]
    )
    sorted_table = (
        pa.Table.from_batches(runs)
        .combine_chunks()
        .take([entry[-1] for entry in merged])
    )
    urls = sorted_table["url_key"].to_numpy()
    url_bounds = run_offsets(urls)
    row_index = np.arange(len(urls))
    url_ranks = (
        row_index
        - np.repeat(url_bounds[:-1], np.diff(url_bounds))
        + 1
        + url_offset * (urls == boundary_url)
    )
    return sorted_table.append_column(
        "position", [row_offset + row_index]
    ).append_column("capture_number", [url_ranks])


def build_capture_index(
    captures: DataFrame,
    range_rows: int = 100_000,
    fan_in: int = 128,
    max_ranges: int = 200_000,
) -> DataFrame:
    """Add ``url_key``, a 0-based global ``position``, and a 1-based ``capture_number`` per URL key.

    ``captures`` must have ``url``, ``timestamp`` and the tie-breakers ``archive`` and ``offset``, as
    returned by ``read_archives``. Nulls in these columns become the empty string, 0 or the Unix epoch,
    except that a null URL stays null and gets an empty key. Duplicate rows get consecutive positions.
    Other columns are preserved unless they have one of the three new names. Empty input gives empty output.

    Each task merges about ``range_rows`` captures and emits them in order. One key and two counts per
    range are broadcast, so the range size grows to cap the number of ranges at about ``max_ranges``.
    Input spanning more than ``fan_in`` ranges is first range-partitioned with that many ranges per
    partition; otherwise run segments would shrink to single rows. These three settings affect only
    performance, not the result.
    """
    key_columns = {
        "url_key": url_key("url"),
        "timestamp": F.coalesce("timestamp", F.timestamp_micros(F.lit(0))),
        "archive": F.coalesce("archive", F.lit("")),
        "offset": F.coalesce("offset", F.lit(0)),
    }
    keyed = store(captures.drop("position", "capture_number").withColumns(key_columns))
    sc = captures.sparkSession.sparkContext
    num_rows = keyed.count()
    range_rows = max(
        min(range_rows, num_rows // sc.defaultParallelism + _SAMPLES_PER_RANGE),
        num_rows // max_ranges,
    )
    boundaries = _sample_range_boundaries(keyed, range_rows)
    num_partitions = -(-num_rows // (fan_in * range_rows))
    partitioned = (
        keyed.repartitionByRange(num_partitions, *SORT_KEY)
        if num_partitions > 1
        else keyed
    )
    runs = store(
        partitioned.mapInArrow(
            partial(_build_sorted_runs, shared=sc.broadcast(boundaries)), _RUN_SCHEMA
        )
    )
    range_offsets = sc.broadcast(_compute_range_offsets(runs, boundaries))
    schema = (
        keyed.schema.toNullable().add("position", "long").add("capture_number", "long")
    )

    def merge_segments(key: tuple[pa.Scalar, ...], segments: pa.Table) -> pa.Table:
        return _merge_range(segments["run"], *range_offsets.value[key[0].as_py()]).cast(
            to_arrow_schema(schema)
        )

    return runs.groupBy("range").applyInArrow(merge_segments, schema)
