"""Encode vectors by their nearest pivots and group those that share pivots in an inverted index.

Based on Amato and Savino (2008) and Tellez, Chávez and Navarro (2011).
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from reviewloom.llm import sign_sketch
from reviewloom.llm.corpus import uniform
from reviewloom.operators.joins import skew_join
from reviewloom.session import materialize

_PIVOTS_PER_SQRT_ROWS = 4
_MIN_PIVOTS = 64
_PIVOT_SPACING = (
    3  # minimum angle between sampled pivots, as a multiple of the threshold angle
)
_BATCH_SIZE = 256
_EPSILON = 1e-9
_POSTING_COLUMNS = ("node", "core", "pivots", "sketch")


def l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Convert non-zero vectors of the same dimension to a float64 matrix of unit-norm rows."""
    matrix = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(
        axis=1, keepdims=True
    )  # avoid overflow when squaring
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class PermutationIndex:
    """Index that pairs vectors as candidates if they share `min_shared` of their `nearest` pivots.

    The pivots are a sample of at most `max_pivots` vectors, the only rows collected to the driver.
    Every vector is indexed. `block_size` bounds the work per task without changing the candidates.

    Sampled pivots are kept much further apart than matching vectors. Otherwise a dense cluster
    would gain pivots as it grows, until its near-duplicates no longer had the same nearest pivots.
    """

    nearest: int = 10
    min_shared: int = 2
    max_pivots: int = 16_384
    block_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.min_shared <= self.nearest <= self.max_pivots:
            raise ValueError(
                "It must hold that 0 < min_shared <= nearest <= max_pivots"
            )

    def describe(self, vectors: DataFrame, threshold: float) -> DataFrame:
        """Add `pivots` (nearest first), `sketch` and a nullable `core` to each `(node, vector)`.

        A core is the set of vectors within half the threshold angle of a center. Every pair in it
        meets the threshold, so a large cluster of near-duplicates needs no pairwise comparison.
        """
        model_bc = vectors.sparkSession.sparkContext.broadcast(
            self._fit(vectors, threshold)
        )
        core_cosine = math.sqrt((1 + threshold) / 2) + _EPSILON

        @arrow_udf("struct<pivots:array<int>, core:int, sketch:binary>")
        def encode_batch(batch: pa.Array) -> pa.Array:
            return _encode_vectors(
                batch, *model_bc.value, self.nearest, core_cosine, self.seed
            )

        return vectors.withColumn("near", encode_batch("vector")).select(
            *vectors.columns, "near.*"
        )

    def seats(self, encoded: DataFrame) -> DataFrame:
        """Replicate each row, without its vector, to every `tile` and `block` it is compared in.

        A node is added to the posting list of each of its pivots. Long lists are split by an
        additional pivot, up to `min_shared` in total, which loses no candidate pairs. Lists that
        are still too long are split into blocks. A tile is a pair of blocks from one list,
        `(space, path, low, high)`, where `path` holds the list's pivots in ascending order.
        """
        postings = encoded.select(
            *_POSTING_COLUMNS, "space", array().cast("array<int>").alias("path")
        )
        leaf_postings = []
        for depth in range(1, self.min_shared + 1):
            with_sizes = materialize(self._with_list_sizes(self._post(postings, depth)))
            needs_split = (col("others") > self.block_size) & lit(
                depth < self.min_shared
            )
            leaf_postings.append(with_sizes.filter(~needs_split))
            postings = with_sizes.filter(needs_split)
            if postings.isEmpty():
                break
        return self._seat(reduce(DataFrame.unionByName, leaf_postings))

    def _fit(self, vectors: DataFrame, threshold: float) -> tuple[np.ndarray, int]:
        """Return the core centers and the number of leading centers that are pivots.

        A sampled vector too close to an earlier one is replaced as a pivot by a random direction.
        It is still used as a center, unless it is a near-duplicate of an earlier one.
        """
        num_rows = vectors.count()
        num_pivots = max(
            _PIVOTS_PER_SQRT_ROWS * math.isqrt(num_rows), _MIN_PIVOTS, self.nearest
        )
        num_pivots = min(num_pivots, self.max_pivots)
        sample_key = uniform(self.seed, "node")
        sampled_rows = (
            vectors.filter(sample_key * num_rows < 2 * num_pivots)
            .orderBy(sample_key)
            .limit(num_pivots)
        )
        sample = sampled_rows.select("vector").toArrow()["vector"].combine_chunks()
        if len(sample) == 0:
            return np.ones((num_pivots, 1), np.float32), num_pivots
        dims = pc.list_value_length(sample)
        normalized = l2_normalize(
            sample.filter(pc.equal(dims, pc.mode(dims)[0]["mode"]))
        )
        normalized = normalized.astype(np.float32)
        rng = np.random.default_rng(self.seed)
        pivots = rng.standard_normal((num_pivots, normalized.shape[1]), np.float32)
        min_angle = min(_PIVOT_SPACING * math.acos(min(threshold, 1)), math.pi)
        max_cosines = _max_cosine_to_previous(normalized)
        is_separated = max_cosines < math.cos(min_angle)
        pivots[np.flatnonzero(is_separated)] = normalized[is_separated]
        return (
            np.vstack([pivots, normalized[~is_separated & (max_cosines < threshold)]]),
            num_pivots,
        )

    def _post(self, postings: DataFrame, depth: int) -> DataFrame:
        """Extend each path by every pivot that leaves enough higher ones to reach `min_shared`."""
        prefix = F.slice(
            sort_array("pivots"), 1, self.nearest - self.min_shared + depth
        )
        last_pivot = coalesce(array_max("path"), lit(-1))
        exploded = postings.withColumn(
            "step", explode(F.filter(prefix, lambda pivot: pivot > last_pivot))
        )
        path = array_append("path", col("step")).alias("path")
        return exploded.select(*_POSTING_COLUMNS, "space", path)

    def _with_list_sizes(self, postings: DataFrame) -> DataFrame:
        """Add each list's largest core over `block_size` (`crowd`) and the count of `others`."""
        core_sizes = postings.groupBy("space", "path", "core").agg(
            count("*").alias("members")
        )
        is_large_core = col("core").isNotNull() & (col("members") > self.block_size)
        list_sizes = core_sizes.groupBy("space", "path").agg(
            F.sum("members").alias("members"),
            F.max(when(is_large_core, struct("members", "core"))).alias("crowd"),
        )
        num_others = col("members") - coalesce("crowd.members", lit(0))
        lists_with_pairs = list_sizes.withColumn("others", num_others).filter(
            "members > 1 AND others > 0"
        )
        return skew_join(postings, lists_with_pairs, ["space", "path"])

    def _seat(self, postings: DataFrame) -> DataFrame:
        """Assign blocks and tiles. `crowd` blocks come last and are never paired together."""

        def count_blocks(num_members: Column) -> Column:
            return ceil(num_members / self.block_size).cast("int")

        other_blocks = count_blocks(col("others"))
        core_blocks = count_blocks(col("members") - col("others"))
        in_large_core = col("core") == col("crowd.core")
        node_hash = F.hash("node")
        block = when(
            in_large_core, other_blocks + pmod(node_hash, core_blocks)
        ).otherwise(pmod(node_hash, other_blocks))
        paired_blocks = sequence(
            lit(0),
            when(in_large_core, other_blocks).otherwise(other_blocks + core_blocks) - 1,
        )
        block_pair = least("block", "met").alias("low"), greatest("block", "met").alias(
            "high"
        )
        replicated = postings.withColumn("block", block).withColumn(
            "met", explode(paired_blocks)
        )
        return replicated.select(
            *_POSTING_COLUMNS,
            "block",
            struct("space", "path", *block_pair).alias("tile"),
        )


def _max_cosine_to_previous(unit_vectors: np.ndarray) -> np.ndarray:
    """Return each row's maximum cosine similarity to any earlier row."""
    max_cosines = []
    for start in range(0, len(unit_vectors), _BATCH_SIZE):
        cosines = unit_vectors[start : start + _BATCH_SIZE] @ unit_vectors.T
        is_earlier = np.tri(*cosines.shape, start - 1, bool)
        max_cosines.append(cosines.max(axis=1, where=is_earlier, initial=-np.inf))
    return np.concatenate(max_cosines)


def _encode_vectors(
    vectors: pa.Array,
    centers: np.ndarray,
    num_pivots: int,
    k: int,
    core_cosine: float,
    seed: int,
) -> pa.Array:
    nearest_pivots = np.empty((len(vectors), k), np.int32)
    nearest_center = np.empty(len(vectors), np.int32)
    in_core = np.empty(len(vectors), bool)
    sign_bits = np.empty((len(vectors), sign_sketch.SKETCH_BYTES), np.uint8)
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        # Vectors of a different dimension reuse the same centers, truncated or repeated to fit.
        resized_centers = centers[:, np.arange(dim) % centers.shape[1]].astype(
            np.float64
        )
        resized_centers /= np.maximum(
            np.linalg.norm(resized_centers, axis=1, keepdims=True), _EPSILON
        )
        dim_rows = np.flatnonzero(dims == dim)
        planes = sign_sketch.generate_hyperplanes(dim, seed)
        for rows in np.array_split(dim_rows, math.ceil(len(dim_rows) / _BATCH_SIZE)):
            normalized = l2_normalize(vectors.take(rows))
            cosines, sign_bits[rows] = (
                normalized @ resized_centers.T,
                sign_sketch.compute_sketches(normalized, planes),
            )
            top_k = np.argpartition(cosines[:, :num_pivots], -k, axis=1)[:, -k:]
            sort_order = np.argsort(-np.take_along_axis(cosines, top_k, axis=1), axis=1)
            nearest_pivots[rows] = np.take_along_axis(top_k, sort_order, axis=1)
            nearest_center[rows], in_core[rows] = (
                cosines.argmax(axis=1),
                cosines.max(axis=1) >= core_cosine,
            )
    pivot_lists = pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * k, nearest_pivots.ravel()
    )
    cores = pa.array(nearest_center, mask=~in_core)
    sketches = pa.array([row.tobytes() for row in sign_bits], pa.binary())
    return pa.StructArray.from_arrays(
        [pivot_lists, cores, sketches], ["pivots", "core", "sketch"]
    )
