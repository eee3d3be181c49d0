"""Running totals (prefix sums) that scale to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, sqrt


def bucket_count(group_size: Column | str) -> Column:
    """Return the number of buckets for a group, balancing bucket size against bucket count."""
    return ceil(sqrt(group_size))


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    bucket_col: str,
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of `amount` per group, ordered by `bucket_col`, then `order_by`.

    The result is the total of the group's preceding buckets plus the total of the bucket's
    preceding rows, so no task ever sorts an entire group. `df` is read twice and must be
    deterministic. `group_col` and `bucket_col` must not contain nulls.
    """

    def sum_preceding(value: Column | str, window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(frame), lit(0))

    buckets = df.groupBy(group_col, bucket_col).agg(F.sum(amount).alias(output_col))
    buckets = buckets.withColumn(
        output_col,
        sum_preceding(output_col, Window.partitionBy(group_col).orderBy(bucket_col)),
    )
    within_bucket = sum_preceding(
        amount, Window.partitionBy(group_col, bucket_col).orderBy(*order_by)
    )
    return df.join(buckets, [group_col, bucket_col]).withColumn(
        output_col, col(output_col) + within_bucket
    )
