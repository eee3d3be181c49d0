"""Exact Hamming-distance self-join using a table of distances to pivots.

By the triangle inequality, the largest difference between two fingerprints' distances to any pivot
is a lower bound on the distance between them (Micó, Oncina and Vidal, 1994). Pairs are pruned
with that bound, and the remaining candidates are verified.

Testing the bound on all pairs would be quadratic, so the table also generates the candidate pairs.
Pivots come in families: a random fingerprint, plus the four that differ from it in one bit of the
family's nibble. Flipping a bit shifts all five distances of every other family equally, so two
fingerprints `d` bits apart have the same *profile* (the distances relative to the first) in all but
at most `d` families. By the pigeonhole principle, they must match on one of `d + 1` disjoint sets
of families, which gives an equi-join key.
"""

import random
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    col,
    concat,
    explode,
    expr,
    lit,
    size,
    struct,
    xxhash64,
    zip_with,
)

from reviewloom.operators.joins import skew_join
from reviewloom.session import materialize, scratch_table

CELL_SIZE = 256

_FAMILY_BITS = 4
_PIVOT_SEED = 0


def find_hamming_pairs(
    nodes: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return each pair `(node, other)` of distinct 64-bit `node`s within `max_distance` bits, once.

    `cell_size` only affects performance: a larger cell is split again on its remaining families,
    which loses no pairs, until it is small enough or has too few free bits left to be large.
    """
    if not 0 <= max_distance < 64 // _FAMILY_BITS:
        raise ValueError(
            f"The distance must be from 0 to {64 // _FAMILY_BITS - 1} bits"
        )
    needs_split = (col("count") > cell_size) & (size("profiles") > max_distance)
    with ExitStack() as stack:
        members, leaf_cells = _compute_pivot_distances(nodes), []
        while not leaf_cells or not members.isEmpty():
            members = _split_cells(members, max_distance + 1)
            cell_counts = members.groupBy("cell").count().filter("count > 1")
            candidates = stack.enter_context(
                scratch_table(skew_join(members, cell_counts, "cell"))
            )
            leaf_cells.append(candidates.filter(~needs_split))
            members = candidates.filter(needs_split)
        return materialize(
            _find_pairs_within_cells(
                reduce(DataFrame.unionByName, leaf_cells), max_distance
            )
        )


def _compute_pivot_distances(nodes: DataFrame) -> DataFrame:
    """Compute each node's pivot `distances` and `profiles`, and put all nodes in one `cell`."""
    rng = random.Random(_PIVOT_SEED)
    distances, profiles = [], []
    for low_bit in range(0, 64, _FAMILY_BITS):
        base_pivot, base_index = rng.getrandbits(64), len(distances)
        family = [
            base_pivot,
            *(base_pivot ^ (1 << (low_bit + bit)) for bit in range(_FAMILY_BITS)),
        ]
        distances += [
            f"tinyint(bit_count(node ^ {pivot - (1 << 63)}L))" for pivot in family
        ]
        deltas = [
            f"distances[{base_index + n}] - distances[{base_index}]"
            for n in range(1, len(family))
        ]
        profiles.append(f"hash({', '.join(deltas)})")
    return nodes.selectExpr(
        "node", f"array({', '.join(distances)}) AS distances"
    ).selectExpr(
        "*",
        f"array({', '.join(profiles)}) AS profiles",
        "0L AS cell",
        "CAST(array() AS array<bigint>) AS earlier_cells",
    )


def _split_cells(members: DataFrame, num_bands: int) -> DataFrame:
    """Replicate each member to `num_bands` child cells, each keyed on a band of its `profiles`."""

    def filter_profiles(band: int, in_band: bool):
        return F.filter("profiles", lambda _, i: (i % num_bands == band) == in_band)

    cell_keys = [
        xxhash64("cell", lit(band), filter_profiles(band, True))
        for band in range(num_bands)
    ]
    children = [
        struct(
            col("cells")[band].alias("cell"),
            filter_profiles(band, False).alias("profiles"),
            concat("earlier_cells", F.slice("cells", 1, band)).alias("earlier_cells"),
        )
        for band in range(num_bands)
    ]
    return (
        members.withColumn("cells", array(*cell_keys))
        .select("node", "distances", explode(array(*children)).alias("child"))
        .select("node", "distances", "child.*")
    )


def _find_pairs_within_cells(members: DataFrame, max_distance: int) -> DataFrame:
    """Find matching pairs within cells, emitting each pair only from the first cell it shares."""
    pairs = (
        members.alias("a").join(members.alias("b"), "cell").filter("a.node < b.node")
    )
    lower_bounds = zip_with("a.distances", "b.distances", lambda a, b: F.abs(a - b))
    return (
        pairs.filter(~arrays_overlap("a.earlier_cells", "b.earlier_cells"))
        .filter(array_max(lower_bounds) <= max_distance)
        .filter(expr("bit_count(a.node ^ b.node)") <= max_distance)
        .select("a.node", col("b.node").alias("other"))
    )
