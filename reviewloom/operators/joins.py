"""Skew-tolerant joins and size-checked broadcast hints."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, lit, octet_length, xxhash64

from reviewloom.session import materialize

BROADCAST_BYTES = 64 << 20
LISTED_IDS = 500

_FIELD_BYTES = 16
_KEY_HASH = "_key_hash"


def choose_join_hint(rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Estimate the size of `rows` and return a join hint for DataFrames up to that size.

    `rows` should be materialized and contain only numeric and string columns. Returns `F.broadcast`
    if broadcasting is enabled and the estimate is within `BROADCAST_BYTES`. Otherwise returns the
    identity function, leaving joins to shuffle.
    """
    if not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
        row_bytes = _FIELD_BYTES * len(rows.columns) + octet_length(
            concat_ws("", *string_cols)
        )
        if (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
            return broadcast
    return lambda df: df


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough.

    Spark overestimates the size of join outputs, and by the time runtime statistics are available
    it has already shuffled the other side. Checking the size up front pays off when the other side
    is the comment store.
    """
    materialized = materialize(rows)
    return choose_join_hint(materialized)(materialized)


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, tolerating arbitrary key skew in `rows`.

    Spark broadcasts `other` if it is small. Otherwise adaptive query execution (AQE) splits a hot
    key across tasks, but only if both sides are shuffled for this join alone. The key stays in one
    task when an adjacent aggregation or window reuses the join's partitioning. Adding a hash of the
    join keys as an extra key gives the join a partitioning that adjacent operators cannot reuse.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        df.withColumn(_KEY_HASH, xxhash64(*join_keys)) for df in (rows, other)
    )
    return left.join(right, [_KEY_HASH, *join_keys], how).drop(_KEY_HASH)


def filter_by_ids(
    rows: DataFrame, key: str, ids: DataFrame | Collection[str]
) -> DataFrame:
    """Return the rows whose `key` is in `ids`. An in-memory collection is pushed down to the scan."""
    if isinstance(ids, DataFrame):
        return skew_join(rows, ids.select(key), key, "left_semi")
    return rows.filter(col(key).isin(list(ids)))


def make_id_filter(ids: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a `filter_by_ids` function: predicate pushdown for few ids, else a size-checked semi join."""
    distinct_ids = materialize(ids.select(key).dropna().distinct())
    collected_ids = distinct_ids.limit(LISTED_IDS + 1).toArrow()[key].to_pylist()
    filter_ids = (
        collected_ids
        if len(collected_ids) <= LISTED_IDS
        else choose_join_hint(distinct_ids)(distinct_ids)
    )
    return lambda rows: filter_by_ids(rows, key, filter_ids)


def without(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Anti-join `rows` against `ids`. Rows with a null key are kept."""
    return skew_join(rows, ids.select(key), key, "left_anti")


def with_exists_flag(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in `keys`, which must be distinct."""
    joined = skew_join(rows, keys.withColumn(flag, lit(True)), keys.columns, "left")
    return joined.withColumn(flag, col(flag).isNotNull())
