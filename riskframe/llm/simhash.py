"""Near-duplicate text detection using SimHash fingerprints and bit-sliced Hamming distance.

Two fingerprints that differ in at most ``radius`` bits match on at least one of ``radius + 1``
disjoint sets of bits, so fingerprints are bucketed by these sets and compared only within a bucket.
Applying the same argument to the remaining bits splits an oversized bucket without missing a match.

Each task transposes its fingerprints into bit planes, with 64 fingerprints per machine word.
Each word operation then updates 64 distances, held in carry-save counters, and a block of 64 is
pruned once all of its distances exceed the radius.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    bounded_slices,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from riskframe.llm.components import (
    EDGE_SCHEMA,
    min_per_component,
    build_spanning_forest,
)
from riskframe.llm.frames import filter_by_keys, row_key, text_or_empty
from riskframe.sources.scratch import Scratch, store

BITS = 64
LANES = 64
SEED = 42

_ALL_LANES = np.uint64(2**LANES - 1)
_BLOCK_BYTES = 4 << 20
_COMPARISONS_PER_CHUNK = 1 << 15
_SHINGLES_PER_CHUNK = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text column as a bigint.

    A-Z is lower-cased, and a bit is set if it is set in over half the XXH64 hashes of the word shingles.
    A text shorter than a shingle is treated as one shingle. A null or blank text gives 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text_or_empty(text).cast("binary"))


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each machine word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that lane ``j`` of ``planes[bit, block]`` holds that bit of fingerprint ``64 * block + j``."""
    columns = np.ascontiguousarray(
        _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).T
    )
    return np.packbits(columns, axis=1, bitorder="little").view("<u8")


def _lane_mask_below(limits: np.ndarray) -> np.ndarray:
    masks = (
        np.uint64(1) << np.clip(limits, 0, LANES - 1).astype(np.uint64)
    ) - np.uint64(1)
    return np.where(limits >= LANES, _ALL_LANES, masks)


def _match_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's ``active`` lanes; return each match's comparison index and lane."""
    # Initialise the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES * (bias >> digit & 1))
        for digit in range(counter_bits)
    ]
    query_indices = np.arange(len(queries))
    for bit in range(0, BITS, 2):
        diff_low, diff_high = (
            planes[b, blocks] ^ (queries >> b & 1) * _ALL_LANES for b in (bit, bit + 1)
        )
        half_sum = diff_low ^ diff_high
        carry = diff_low & diff_high | half_sum & counters[0]
        counters[0] ^= half_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        active = active & ~carry
        if not active.all():
            keep = np.flatnonzero(active)
            query_indices, queries, blocks, active = (
                query_indices[keep],
                queries[keep],
                blocks[keep],
                active[keep],
            )
            counters = [counter[keep] for counter in counters]
    matches, lanes = np.nonzero(_unpack_bits(active))
    return query_indices[matches], lanes


def find_pairs_within_radius(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield index pairs (i < j) within Hamming distance ``radius`` in each contiguous run of ``buckets``."""
    fingerprints = fingerprints.view(np.uint64)
    planes = _to_bit_planes(fingerprints)
    offsets = run_offsets(buckets)
    rows = np.arange(len(fingerprints))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    first_block = (rows + 1) // LANES
    block_count = np.where(rows + 1 < ends, (ends - 1) // LANES - first_block + 1, 0)
    for chunk in bounded_slices(block_count, _COMPARISONS_PER_CHUNK):
        query = np.repeat(rows[chunk], block_count[chunk])
        block = concat_ranges(first_block[chunk], block_count[chunk])
        active = _lane_mask_below(ends[query] - LANES * block) & ~_lane_mask_below(
            query + 1 - LANES * block
        )
        matches, lanes = _match_lanes_within_radius(
            planes, fingerprints[query], block, active, radius
        )
        yield query[matches], LANES * block[matches] + lanes


def _build_bucket_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "bucket", _BLOCK_BYTES):
        fingerprints = block["node"].to_numpy()
        for left, right in find_pairs_within_radius(
            fingerprints, block["bucket"].to_numpy(), radius
        ):
            yield build_spanning_forest(fingerprints[left], fingerprints[right])


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return ``mask`` extended by disjoint sets of its unset bits; near-duplicates match on at least one set."""
    unset_bits = [
        1 << bit if bit < BITS - 1 else -(1 << bit)
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return sorted(
        {mask | sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)}
    )


def _assign_buckets(
    nodes: DataFrame, radius: int, max_bucket: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield the ``bucket`` and ``node`` rows at each level for buckets that need no further splitting."""
    pending, masks = nodes.select("node", F.lit(0).cast("bigint").alias("mask")), [0]
    # A bucket with at most radius unmasked bits cannot be split, but holds at most 2**radius fingerprints.
    limit = max(max_bucket, 2**radius)
    while True:
        mask_map = F.map_from_arrays(
            F.lit(masks).cast("array<bigint>"),
            F.array(
                *(
                    F.lit(_refine_mask(mask, radius)).cast("array<bigint>")
                    for mask in masks
                )
            ),
        )
        split = pending.select(
            "node",
            F.col("mask").alias("coarse"),
            F.explode(mask_map[F.col("mask")]).alias("mask"),
        )
        keyed = split.select(
            "node", "mask", F.expr("xxhash64(coarse, mask, node & mask) AS bucket")
        )
        bucket_sizes = keyed.groupBy("bucket", "mask").count()
        oversized = scratch.store(
            bucket_sizes.filter(F.col("count") > limit).drop("count")
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            yield keyed.select("bucket", "node")
            return
        yield keyed.join(oversized, ["bucket", "mask"], "anti").select("bucket", "node")
        pending = scratch.store(
            keyed.join(oversized, ["bucket", "mask"], "semi")
            .select("node", "mask")
            .distinct()
        )


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 2, max_bucket: int = 8192
) -> DataFrame:
    """Add a ``leader`` column holding the smallest member of each row's connected component.

    Expects materialised ``fingerprint`` and ``member`` rows. Fingerprints are deduplicated before
    comparison. ``max_bucket`` affects only performance, not the result.
    """
    if not 0 <= radius < BITS // 2:
        raise ValueError(f"radius must lie in [0, {BITS // 2})")
    with Scratch(fingerprints.sparkSession) as scratch:
        distinct = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("member").alias("leader")
        )
        nodes = scratch.store(distinct)
        buckets = reduce(
            DataFrame.union, _assign_buckets(nodes, radius, max_bucket, scratch)
        )
        sorted_buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
        edges = sorted_buckets.mapInArrow(
            partial(_build_bucket_edges, radius=radius), EDGE_SCHEMA
        )
        leaders = store(min_per_component(nodes, edges, "leader", scratch))
    return fingerprints.join(
        leaders.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Return the id, ``row_key``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest
    id in the connected component. Texts are never truncated; null and blank texts have fingerprint 0
    and are matched normally. Duplicate rows are all returned. ``component_id`` is null only if every
    id in the group is null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = docs.select(
        F.col(id_column).alias("member"),
        row_key(id_column, text).alias("row_key"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(store(fingerprints), radius).select(
        F.col("member").alias(id_column),
        "row_key",
        "fingerprint",
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all columns.

    If that row is duplicated, one copy is kept. A group with only null ids keeps each distinct text.
    """
    groups = find_near_duplicate_groups(docs, id_column, text, shingle_words, radius)
    key_counts = groups.groupBy(
        "row_key", F.col(id_column).eqNullSafe(F.col("component_id")).alias("leads")
    ).count()
    duplicates = store(key_counts.filter("NOT leads OR count > 1"))
    key = row_key(id_column, text)
    unique_docs = filter_by_keys(docs, key, duplicates.select("row_key"), "anti")
    duplicate_leaders = duplicates.filter("leads").select("row_key")
    if duplicate_leaders.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, key, duplicate_leaders, "semi").dropDuplicates(
            [id_column, text]
        )
    )
