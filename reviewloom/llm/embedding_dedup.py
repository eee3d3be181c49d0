"""Find near-duplicate embeddings with a pivot-permutation index and cosine similarity checks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    expr,
    forall,
    inline,
    lit,
    lpad,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from reviewloom.llm import sign_sketch
from reviewloom.llm.components import with_component_minimum
from reviewloom.llm.permutation_index import PermutationIndex, l2_normalize
from reviewloom.operators.joins import skew_join
from reviewloom.session import materialize, scratch_table, repartition_if_needed

SIMILARITY_THRESHOLD = 0.93

# Per-node result of one comparison: the number of linked vectors and a node in the same component.
_LINK_COUNT_SCHEMA = "node binary, links long, other binary"


class _Tile(NamedTuple):
    """The members of two blocks of an inverted list, with a mask of their candidate pairs.

    `is_candidate` has one row per member index in `left` and one column per index in `right`.
    """

    members: pa.StructArray
    left: np.ndarray
    right: np.ndarray
    is_candidate: np.ndarray


def group_similar_embeddings(
    embeddings_df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    index: PermutationIndex = PermutationIndex(),
) -> DataFrame:
    """Group the rows of `(vec_id, embedding, label)` into components of near-duplicates.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. `n_links` is the
    number of other rows linked to the row, `component_id` is the minimum id in its connected
    component, and `kept` is true if that id is the row's own.

    Vectors with the same label and dimension are linked if the index retrieves the pair and their
    double-precision cosine similarity is at least `threshold`. The default index has about 99%
    recall for pairs at a similarity of exactly 0.93, and higher recall for closer pairs.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Duplicate rows are linked to each other. A null id is never used as
    the id of a component that contains a non-null id.

    Pairs are counted where they are compared and never materialized, and identical vectors are
    compared only once. The inverted lists store compact sketches, and a full vector is shuffled
    only to the lists where a candidate has a similar sketch. This prefilter loses at most one link
    in a million.
    """
    keyed_df = embeddings_df.select(
        "vec_id",
        struct("label", size("embedding").alias("length")).alias("space"),
        col("embedding").alias("vector"),
        when(is_valid_embedding(), _hash_128("label", "embedding")).alias("node"),
    )
    by_vector = keyed_df.filter("node IS NOT NULL").groupBy("node", "space", "vector")
    distinct_df = by_vector.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    with (
        scratch_table(distinct_df) as vectors_df,
        scratch_table(
            index.describe(repartition_if_needed(vectors_df), threshold)
        ) as indexed_df,
    ):
        link_counts_df = _compare_tiles(indexed_df, index, threshold).unionByName(
            _count_intra_core_links(indexed_df)
        )
        link_counts_df = materialize(link_counts_df)
        duplicate_links_df = indexed_df.select(
            "node", (col("copies") - 1).alias("links"), "first_id"
        )
        nodes_df = materialize(
            duplicate_links_df.unionByName(
                link_counts_df.drop("other"), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(F.sum("links").alias("links"), F.min("first_id").alias("first_id"))
        )
    edges_df = link_counts_df.filter("node <> other").select("node", "other").distinct()
    components_df = with_component_minimum(nodes_df, edges_df, "first_id")
    component_id = coalesce("first_id", "vec_id").cast("long")
    return skew_join(
        keyed_df.select("vec_id", "node"), components_df, "node", "left"
    ).select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def is_valid_embedding() -> Column:
    """Check that a row has a non-null label and a non-zero vector of finite values."""
    all_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return col("label").isNotNull() & all_finite & exists("embedding", lambda x: x != 0)


def _hash_128(*columns: str) -> Column:
    """Hash the columns to 128 bits, since 64-bit hashes would collide among billions of vectors."""
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in range(2)
    )
    return unhex(concat(*hex_hashes))


def _count_intra_core_links(indexed_df: DataFrame) -> DataFrame:
    """Count the links within each core, where the triangle inequality guarantees all pairs match."""
    members_df = indexed_df.filter("core IS NOT NULL").select(
        "node", "space", "core", "copies"
    )
    cores_df = members_df.groupBy("space", "core").agg(
        F.sum("copies").alias("vectors"), F.min("node").alias("other")
    )
    joined_df = skew_join(members_df, cores_df, ["space", "core"])
    return joined_df.select("node", expr("vectors - copies").alias("links"), "other")


def prefilter_tile_assignments(
    indexed_df: DataFrame, index: PermutationIndex, threshold: float
) -> DataFrame:
    """Return the `(tile, node, block)` assignments that have a candidate with a similar sketch."""
    max_hamming_distance = sign_sketch.most_differing_bits(threshold)

    @arrow_udf("array<int>")
    def prefilter_members(keys: pa.Array, members: pa.Array) -> pa.Array:
        tiles = _iter_tiles(keys, members, index.min_shared)
        return pa.array(
            [_prefilter_tile(tile, max_hamming_distance) for tile in tiles],
            pa.list_(pa.int32()),
        )

    tiles = _group_by_tile(index.seats(indexed_df), "sketch")
    prefiltered_df = tiles.withColumn("places", prefilter_members("tile", "members"))
    selected_members = transform("places", lambda position: col("members")[position])
    return prefiltered_df.select("tile", inline(selected_members)).select(
        "tile", "node", "block"
    )


def _compare_tiles(
    indexed_df: DataFrame, index: PermutationIndex, threshold: float
) -> DataFrame:
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = _iter_tiles(batch["tile"], batch["members"], index.min_shared)
            results = (_compare_tile(tile, threshold) for tile in tiles)
            if link_counts := [result for result in results if result is not None]:
                yield pa.concat_batches(link_counts)

    assignments_df = skew_join(
        prefilter_tile_assignments(indexed_df, index, threshold), indexed_df, "node"
    )
    return _group_by_tile(assignments_df, "copies", "vector").mapInArrow(
        compare_batches, _LINK_COUNT_SCHEMA
    )


def _group_by_tile(assignments_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per `tile` with its `members`, which span at most two blocks."""
    core = coalesce("core", lit(-1)).alias("core")
    member = struct("node", "block", "pivots", core, *extra_columns)
    return assignments_df.groupBy("tile").agg(collect_list(member).alias("members"))


def _iter_tiles(
    keys: pa.StructArray, member_lists: pa.ListArray, min_shared: int
) -> Iterator[_Tile]:
    for key, member_list in zip(keys.to_pylist(), member_lists):
        members = member_list.values
        blocks, cores = (members.field(name).to_numpy() for name in ("block", "core"))
        pivots = members.field("pivots").flatten().to_numpy().reshape(len(members), -1)
        left = np.flatnonzero(blocks == key["low"])
        right = np.flatnonzero(blocks == key["high"])
        is_candidate = _shared_pivot_mask(pivots, left, right, key["path"], min_shared)
        is_candidate &= (cores[left, None] != cores[right]) | (cores[right] < 0)
        if key["low"] == key["high"]:
            is_candidate &= left[:, None] < right
        yield _Tile(members, left, right, is_candidate)


def _prefilter_tile(tile: _Tile, max_hamming_distance: int) -> np.ndarray:
    """Return the indices of members whose sketch is within the Hamming limit of a candidate's."""
    rows, columns = np.nonzero(tile.is_candidate)
    src, dst = tile.left[rows], tile.right[columns]
    is_near = (
        sign_sketch.hamming_distances(tile.members.field("sketch"), src, dst)
        <= max_hamming_distance
    )
    return np.union1d(src[is_near], dst[is_near]).astype(np.int32)


def _compare_tile(tile: _Tile, threshold: float) -> pa.RecordBatch | None:
    """Return per-node link counts for candidate pairs that meet the threshold, or None if none do."""
    members, left, right, is_candidate = tile
    copies = members.field("copies").to_numpy()
    unit_vectors = l2_normalize(members.field("vector"))
    rows, columns = np.nonzero(
        is_candidate & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
    )
    if len(rows) == 0:
        return None
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])
    link_counts = np.bincount(src, copies[dst], len(members)).astype(np.int64)
    linked_indices = np.flatnonzero(link_counts)
    nodes = members.field("node")
    roots = _find_local_components(src, dst, len(members))[linked_indices]
    arrays = [
        nodes.take(linked_indices),
        pa.array(link_counts[linked_indices]),
        nodes.take(roots),
    ]
    return pa.record_batch(arrays, ["node", "links", "other"])


def _shared_pivot_mask(
    pivots: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    path: list[int],
    min_shared: int,
) -> np.ndarray:
    """Return a mask of the pairs that share at least `min_shared` pivots, the lowest being `path`.

    The `path` condition ensures that each pair is counted in only one inverted list.
    """
    unique_pivots, codes = np.unique(pivots, return_inverse=True)
    codes = codes.reshape(pivots.shape)
    postings = np.zeros((len(unique_pivots), len(right)), bool)
    postings[codes[right], np.arange(len(right))[:, None]] = True
    hits = postings[codes[left]]
    prefix_hits = hits & (pivots[left] <= path[-1])[:, :, None]
    has_min_shared = hits.sum(axis=1, dtype=np.int16) >= min_shared
    return has_min_shared & (prefix_hits.sum(axis=1, dtype=np.int16) == len(path))


def _find_local_components(
    src: np.ndarray, dst: np.ndarray, num_members: int
) -> np.ndarray:
    """Label each member with the lowest member index in its connected component within the tile."""
    roots = np.arange(num_members)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
