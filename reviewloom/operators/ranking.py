"""Top-k, scaling, sampling and row numbering that avoid sorting a large group in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    try_divide,
)

from reviewloom.session import materialize, get_parallelism

SortOrder = Sequence[Column | str]


class ScaleRange(NamedTuple):
    """A target range, with a fallback value (`flat`) for when all inputs are equal."""

    low: float
    high: float
    flat: float


def top_k(
    df: DataFrame,
    order_by: SortOrder,
    k: int,
    group_by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the first `k` rows overall or per group, numbered from 1 in column `rank`.

    Each task keeps only `k` rows per group before the shuffle, which limits the impact of skew.
    With groups, this applies for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000).
    """
    if not group_by:
        df = df.orderBy(*order_by).limit(k)
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= k) if group_by else ranked


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row in `order_by` order."""
    return top_k(df, order_by, 1, keys, "_place").drop("_place")


def min_max_scale(
    df: DataFrame,
    score: Column,
    scale: ScaleRange,
    group_by: Sequence[str] = (),
    into: str = "value",
) -> DataFrame:
    """Map `score` linearly onto `scale` within each group. Intended for the output of `top_k`."""
    window = Window.partitionBy(*group_by)
    min_score = F.min(score).over(window)
    max_score = F.max(score).over(window)
    scaled = scale.low + try_divide(
        (score - min_score) * (scale.high - scale.low), max_score - min_score
    )
    return df.withColumn(into, coalesce(scaled, lit(float(scale.flat))))


def sample_by_hash(df: DataFrame, key: str, seed: int, n: int) -> DataFrame:
    """Sample exactly `n` rows (all, if fewer) by a seeded hash of `key`, adding `position`."""
    key_hash = md5(concat(lit(f"{seed}:"), key))
    return top_k(df, [key_hash, key], n, rank="position")


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    group_by: Sequence[str] = (),
    into: str = "position",
    size_into: str | None = None,
) -> DataFrame:
    """Add a 1-based row number, overall or per group, that scales to groups of any size.

    Rows are range-partitioned evenly. A row's number is its position in its partition plus its
    group's row count in earlier partitions, so the windows only see one row per group and
    partition. The partitions are materialized first, because the counts and positions must use the
    same boundaries. `order_by` must have no ties within a group, and `group_by` must have no
    nulls. `size_into` names an optional output column for the group's total row count.
    """
    partitioned = materialize(
        df.repartitionByRange(get_parallelism(df.sparkSession), *group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_sizes = partitioned.groupBy(*group_by, "_slice").agg(
        count("*").alias("size"), F.max("_row").alias("last_row")
    )
    window = Window.partitionBy(*group_by)
    offset = F.sum("size").over(window.orderBy("_slice")) - col("last_row")
    group_size = [F.sum("size").over(window).alias(size_into)] if size_into else []
    offsets = partition_sizes.select(
        *group_by, "_slice", offset.alias("_shift"), *group_size
    )
    if not group_by:
        offsets = broadcast(offsets)  # one row per partition
    numbered = partitioned.join(offsets, [*group_by, "_slice"]).withColumn(
        into, expr("_row + _shift")
    )
    return numbered.drop("_slice", "_row", "_shift")


def with_running_sum(
    df: DataFrame, order_by: SortOrder, value_col: str, into: str
) -> DataFrame:
    """Add an inclusive running sum of `value_col`, range-partitioned as in `with_row_number`."""
    repartitioned = df.repartitionByRange(get_parallelism(df.sparkSession), *order_by)
    partitioned = materialize(repartitioned.withColumn("_slice", spark_partition_id()))
    offset = F.sum(F.sum(value_col)).over(Window.orderBy("_slice")) - F.sum(value_col)
    offsets = broadcast(
        partitioned.groupBy("_slice").agg(offset.alias(into))
    )  # one row per partition
    local_sum = F.sum(value_col).over(Window.partitionBy("_slice").orderBy(*order_by))
    return (
        partitioned.join(offsets, "_slice")
        .withColumn(into, col(into) + local_sum)
        .drop("_slice")
    )
