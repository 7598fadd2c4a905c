"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH.

The hash follows Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015): rotate a
vector with random sign flips and fast Hadamard transforms, then take the nearest signed axis. In each
hash table a vector has a home bucket and also probes the next most likely ones. A pair is a candidate
if one vector probes the other's home bucket, and becomes an edge if its cosine similarity in double
precision meets the threshold.

Each pair is counted only in the first table where it collides, so tasks emit per-vector totals instead
of pairs. Identical vectors are hashed once, vectors are shuffled only to buckets that may contain a
first collision, and skewed buckets are split into tiles. Tables are processed a few at a time, so only
their probes take up executor disk space.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sqltext import named_columns
from riskframe.llm.arrays import run_offsets, rebatch_by_key
from riskframe.llm.components import min_per_component, find_local_components
from riskframe.sources.scratch import Scratch, store

# Only this many rotated coordinates are hashed, which makes recall independent of the dimension.
AXES = 64

# The low bits of a bucket key hold the table index.
_TABLE_BITS = 8
MAX_TABLES = 1 << _TABLE_BITS

_SIGN_FLIPS = 3
_VALUES_PER_CHUNK = 1 << 18
_BLOCK_BYTES = 4 << 20
_PAIRS_PER_CHUNK = 1 << 18


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result, size = values.copy(order="C"), len(values)
    for level in range(size.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result * size**-0.5


def _scale_by_max_abs(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to a maximum absolute value of 1 in double precision, so that squaring cannot overflow."""
    return vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``tables`` hash tables, ``rotations`` hashes per bucket id and ``probes`` probes per table.

    The defaults miss about one in 10,000 pairs at cosine similarity 0.93, and fewer above it. Lower
    thresholds need more tables; a fourth rotation is recommended for billions of vectors in one group.
    """

    tables: int = 10
    rotations: int = 3
    probes: int = 8
    seed: int = 42

    def __post_init__(self):
        if not (
            1 <= self.tables <= MAX_TABLES
            and 1 <= self.rotations <= 8
            and 1 <= self.probes <= AXES
        ):
            raise ValueError(
                f"hashing needs 1 to {MAX_TABLES} tables, 1 to 8 rotations and 1 to {AXES} probes"
            )

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Return rotated coordinates with shape (rotations, vectors, tables, axes)."""
        num_vectors, dimension = vectors.shape
        padded_dimension = max(AXES, 1 << (dimension - 1).bit_length())
        shape = (_SIGN_FLIPS, padded_dimension, self.rotations, self.tables, 1)
        values = np.zeros((padded_dimension, 1, 1, num_vectors), np.float32)
        values[:dimension, 0, 0] = _scale_by_max_abs(vectors).T
        for signs in np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), shape
        ):
            values = hadamard_transform(values * signs)
        return np.ascontiguousarray(values[:AXES].transpose(1, 3, 2, 0))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids with shape (vectors, tables, probes). The first probe is the home bucket."""
        shape = (len(vectors), self.tables, -1)
        codes = np.zeros((*shape[:2], 1), np.int64)
        costs = np.zeros((*shape[:2], 1), np.float32)
        for rotated in self._rotate(vectors):
            axes = np.argsort(-np.abs(rotated))[..., : self.probes]
            nearest = np.take_along_axis(rotated, axes, -1)
            vertices = 2 * axes + (nearest < 0)
            gaps = np.abs(nearest[..., :1]) - np.abs(nearest)
            codes = (2 * AXES * codes[..., None] + vertices[..., None, :]).reshape(
                shape
            )
            costs = (costs[..., None] + gaps[..., None, :]).reshape(shape)
            best = np.argsort(costs)[..., : self.probes]
            codes = np.take_along_axis(codes, best, -1)
            costs = np.take_along_axis(costs, best, -1)
        return codes

    def column(self, vector: str) -> Column:
        """Compute ``buckets`` for a column of valid vectors, flattened to one array per row."""
        width = self.tables * self.probes

        @F.arrow_udf("array<bigint>")
        def cross_polytope_buckets(vectors: pa.Array) -> pa.Array:
            codes = np.zeros((len(vectors), width), np.int64)
            dimensions = vectors.value_lengths().to_numpy()
            for dimension in np.unique(dimensions).tolist():
                rows = np.flatnonzero(dimensions == dimension)
                chunk_size = max(
                    16,
                    _VALUES_PER_CHUNK
                    // (max(dimension, AXES) * self.tables * self.rotations),
                )
                for chunk in np.split(rows, range(chunk_size, len(rows), chunk_size)):
                    matrix = (
                        vectors.take(chunk).flatten().to_numpy().reshape(-1, dimension)
                    )
                    codes[chunk] = self.buckets(matrix).reshape(-1, width)
            return pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * width, codes.ravel()
            )

        return cross_polytope_buckets(vector)


def _assign_buckets(
    points: DataFrame, hashing: CrossPolytopeHash, tables: range, scratch: Scratch
) -> DataFrame:
    """Return the members of each bucket in ``tables`` that has a collision, with their home buckets in all tables.

    Bucket keys within a ``space`` differ only in their low bytes, so they compress well in a shuffle.
    Spaces that collide on a key share its tiles, but their vectors are never compared with each other.
    """
    codes = F.slice(
        "buckets", tables.start * hashing.probes + 1, len(tables) * hashing.probes
    )
    probes = points.select("node", "space", F.posexplode(codes)).selectExpr(
        "node",
        f"shiftleft(space ^ col, {_TABLE_BITS}) | ({tables.start} + pos DIV {hashing.probes}) AS bucket",
        f"pos % {hashing.probes} = 0 AS at_home",
    )
    singleton_node = F.expr("if(count(*) = 1, min(node), NULL) AS lone_host")
    occupied_buckets = scratch.store(
        probes.filter("at_home").groupBy("bucket").agg(singleton_node)
    )
    # The only vector in a home bucket is included only if another vector probes that bucket.
    hits = scratch.store(
        probes.join(occupied_buckets, "bucket").filter("NOT node <=> lone_host")
    )
    members = hits.selectExpr(
        "bucket",
        f"bucket & {MAX_TABLES - 1} AS table_number",
        "stack(2, node, at_home, lone_host, true) AS (node, at_home)",
    )
    home_buckets = F.array(
        *(F.col("buckets")[table * hashing.probes] for table in range(hashing.tables))
    )
    node_lookup = points.select("node", "digest", home_buckets.alias("homes"))
    return scratch.store(members.dropna().distinct().join(node_lookup, "node"))


def _find_candidate_buckets(
    members: DataFrame, num_tables: int, tile_rows: int
) -> DataFrame:
    """Return the tile grid size (``rows``, ``columns``) of each bucket that may hold a pair's first collision.

    Buckets whose members all shared a home bucket in an earlier table are skipped, as they have no new pairs.
    """
    prior_collisions = [
        f"table_number > {t} AND min(homes[{t}]) = max(homes[{t}])"
        for t in range(num_tables)
    ]
    grid_sizes = members.groupBy("bucket", "table_number").agg(
        F.expr(f"ceil(count_if(at_home) / {tile_rows}) AS rows"),
        F.expr(f"ceil(count(*) / {tile_rows}) AS columns"),
        F.expr(" OR ".join(prior_collisions)).alias("met_before"),
    )
    return grid_sizes.filter("NOT met_before").select("bucket", "rows", "columns")


def _assign_tiles(
    points: DataFrame,
    hashing: CrossPolytopeHash,
    tables: range,
    tile_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Assign vectors to tiles, each pairing bounded subsets of a bucket's indexed and query vectors.

    ``hosts`` flags the indexed vectors, for which this is the home bucket, and ``visits`` flags the query
    vectors, which probe it. ``buckets`` is truncated after the tile's table.
    """
    members = _assign_buckets(points, hashing, tables, scratch)
    salted = members.join(
        scratch.store(_find_candidate_buckets(members, hashing.tables, tile_rows)),
        "bucket",
    ).selectExpr(
        "*",
        "pmod(hash(node), rows) AS own_row",
        "pmod(xxhash64(node), columns) AS own_column",
    )
    cells_expr = """inline(array_union(
        transform(sequence(0, rows - 1), row -> struct(row, own_column AS col)),
        transform(if(at_home, sequence(0, columns - 1), array()), col -> struct(own_row AS row, col))))"""
    assignments = salted.selectExpr("*", cells_expr).selectExpr(
        "digest",
        "table_number",
        "xxhash64(bucket, row, col) AS tile",
        "at_home AND row = own_row AS hosts",
        "col = own_column AS visits",
    )
    tiled = assignments.join(
        points.select("digest", "node", "space", "vector", "buckets", "copies"),
        "digest",
    )
    return tiled.withColumn(
        "buckets",
        F.expr(f"slice(buckets, 1, int(table_number + 1) * {hashing.probes})"),
    )


def _find_similar_pairs(
    block: pa.RecordBatch, threshold: float
) -> Iterator[np.ndarray]:
    """Yield bounded chunks of (indexed, query) row index pairs that share a tile and meet the threshold."""
    values = block["vector"].values.to_numpy()
    offsets = block["vector"].offsets.to_numpy()
    is_indexed, is_query = (
        block[role].to_numpy(zero_copy_only=False) for role in ("hosts", "visits")
    )
    group_offsets = np.union1d(
        run_offsets(block["tile"].to_numpy()), run_offsets(block["space"].to_numpy())
    )
    pair_buffer, num_pairs = [], 0
    for start, stop in pairwise(group_offsets.tolist()):
        unit_vectors = _scale_by_max_abs(
            values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
        )
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        indexed_rows = np.flatnonzero(is_indexed[start:stop])
        query_rows = np.flatnonzero(is_query[start:stop])
        indexed_hits, query_hits = np.nonzero(
            unit_vectors[indexed_rows] @ unit_vectors[query_rows].T >= threshold
        )
        pair_buffer.append(
            start + np.stack([indexed_rows[indexed_hits], query_rows[query_hits]])
        )
        num_pairs += len(indexed_hits)
        if num_pairs >= _PAIRS_PER_CHUNK or stop == block.num_rows:
            yield np.concatenate(pair_buffer, axis=1)
            pair_buffer, num_pairs = [], 0


def _deduplicate_pairs(
    pairs: np.ndarray, nodes: np.ndarray, tables: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Drop self-pairs and pairs that collided in an earlier table.

    If a pair matches in both directions, keep the one where the smaller node is the query.
    """
    pairs = pairs[:, pairs[0] != pairs[1]]
    for table in range(buckets.shape[1]):
        (indexed, query), probes = pairs, buckets[:, table]
        forward_hit = (probes[indexed, :1] == probes[query]).any(axis=1)
        reverse_hit = (probes[query, :1] == probes[indexed]).any(axis=1)
        collided_earlier = (table < tables[indexed]) & (forward_hit | reverse_hit)
        is_reverse_duplicate = (
            (table == tables[indexed]) & reverse_hit & (nodes[indexed] < nodes[query])
        )
        pairs = pairs[:, ~(collided_earlier | is_reverse_duplicate)]
    return pairs


def _build_tile_edges(
    batches: Iterable[pa.RecordBatch], hashing: CrossPolytopeHash, threshold: float
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "tile", _BLOCK_BYTES):
        nodes, tables, copies = (
            block[name].to_numpy() for name in ("node", "table_number", "copies")
        )
        buckets = np.zeros((len(nodes), hashing.tables, hashing.probes), np.int64)
        codes = block["buckets"].flatten()
        buckets[np.arange(hashing.tables) <= tables[:, None]] = (
            codes.to_numpy().reshape(-1, hashing.probes)
        )
        for similar_pairs in _find_similar_pairs(block, threshold):
            pairs = _deduplicate_pairs(similar_pairs, nodes, tables, buckets)
            linked_nodes, parents = find_local_components(*nodes[pairs])
            degrees = np.zeros(len(linked_nodes), np.int64)
            np.add.at(
                degrees,
                np.searchsorted(linked_nodes, nodes[pairs.ravel()]),
                copies[pairs[::-1].ravel()],
            )
            yield pa.record_batch(
                {"node": linked_nodes, "parent": parents, "partners": degrees}
            )


def _add_vector_keys(
    vectors: DataFrame, id_column: str, vector: str, within: str | None
) -> DataFrame:
    """Add the blocking key ``space`` and a 128-bit ``digest``, which is null for invalid rows."""
    group = F.col(within) if within else F.lit(0)
    rows = vectors.select(
        F.col(id_column).alias("id"),
        F.col(vector).alias("vector"),
        group.alias("label"),
    )
    is_valid = """label IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(x) < double('inf'))"""
    return rows.selectExpr(
        "id",
        "vector",
        "xxhash64(label, size(vector)) AS space",
        f"if({is_valid}, array(xxhash64(label, vector), xxhash64(1, vector, label)), NULL) AS digest",
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    hashing: CrossPolytopeHash = CrossPolytopeHash(),
    tile_rows: int = 192,
    tables_per_pass: int = 5,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Two vectors are linked if their cosine similarity is at least ``threshold`` and they have the same
    dimension and the same non-null value in the ``within`` column. Vectors that are null, empty or all
    zeros, or contain a null or non-finite element, are never linked. Duplicate rows are all returned
    and linked to each other. A null id is never used as a component id and is never kept. Other columns
    are ignored, and empty input gives empty output. ``tile_rows`` and ``tables_per_pass`` affect only
    performance, not the result.
    """
    keyed = _add_vector_keys(vectors, id_column, vector, within)
    distinct_vectors = (
        keyed.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            *named_columns(
                space="first(space)",
                vector="first(vector)",
                copies="count(*)",
                leader="min(id)",
            )
        )
        .withColumns(
            {
                "buckets": hashing.column("vector"),
                "node": F.monotonically_increasing_id(),
            }
        )
    )
    build_edges = partial(_build_tile_edges, hashing=hashing, threshold=threshold)
    with Scratch(vectors.sparkSession) as scratch:
        # Bucket by digest so that joining tiles to their vectors does not shuffle the full vector table.
        points = scratch.store(distinct_vectors, bucket_by="digest")
        edge_dfs = []
        for first_table in range(0, hashing.tables, tables_per_pass):
            tables = range(
                first_table, min(first_table + tables_per_pass, hashing.tables)
            )
            with Scratch(vectors.sparkSession) as pass_scratch:
                tiles = _assign_tiles(
                    points, hashing, tables, tile_rows, pass_scratch
                ).repartition("tile")
                ordered = tiles.drop("digest").sortWithinPartitions("tile", "space")
                edge_dfs.append(
                    scratch.store(
                        ordered.mapInArrow(
                            build_edges, "node bigint, parent bigint, partners bigint"
                        )
                    )
                )
        tile_edges = reduce(DataFrame.union, edge_dfs)
        degrees = tile_edges.groupBy("node").agg(F.sum("partners").alias("partners"))
        link_counts = points.join(degrees, "node", "left").selectExpr(
            "node", "digest", "leader", "copies - 1 + coalesce(partners, 0) AS n_links"
        )
        edges = tile_edges.select("node", "parent")
        duplicates = store(
            min_per_component(
                link_counts.filter("n_links > 0"), edges, "leader", scratch
            )
        )
    component_id = F.coalesce("leader", "id")
    # Give invalid rows evenly distributed join keys that match nothing; null keys would skew into one task.
    salted = keyed.select(
        "id", F.coalesce("digest", F.array(F.xxhash64("id"))).alias("digest")
    )
    return salted.join(duplicates, "digest", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )
