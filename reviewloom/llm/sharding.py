"""Range-partition a corpus into size-balanced shards, using splitters sampled from its keys."""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from reviewloom.llm.corpus import wrap_rows, unwrap_rows, uniform
from reviewloom.session import scratch_table, get_parallelism

# Target bytes sorted per task. Beyond `MAX_RANGES`, ranges get larger rather than more numerous.
TARGET_RANGE_BYTES = 512 << 20
MAX_RANGES = 50_000

# Fraction of a shard's bytes that may overflow into an adjacent shard to avoid splitting a range.
TOLERANCE = 0.005
SINGLE_KEY_TOLERANCE = 0.05

_RANGES_PER_SHARD = 8
_NUM_SUBRANGES = 32
_SAMPLES_PER_RANGE = 20
_SORT_KEY_SCHEMA = "struct<key:string, tie:bigint>"
_BEFORE_ALL_TIES = -(1 << 62) - 1
_AFTER_ALL_TIES = 1 << 62

SortKey = tuple[str, int]


class _Range(NamedTuple):
    number: int
    rows: int
    size: int
    has_many_keys: bool
    is_divisible: bool
    shard: int
    overflow: float  # bytes outside the shard's bounds, as a fraction of the shard size


def record_size() -> Column:
    """Return a row's size in bytes: its UTF-8 text length (0 if null) plus a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def shard_documents(
    documents: DataFrame, num_shards: int, key: Column | None = None, seed: int = 0
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within it, ordered by `key`.

    `key` is a string column, with null treated as empty. It defaults to a hash of the text, which
    randomizes the order and keeps identical texts adjacent. Rows with the same key share a shard
    unless that would cause skew, in which case they are split by id. Rows with the same key and id
    are never split. If there are fewer rows than shards, some shards stay empty.

    Splitters are the quantiles of a size-weighted sample. The resulting ranges are measured
    exactly, and any that are oversized or cross a shard boundary are resampled and split again.
    Planning reads only keys and sizes; the full rows are shuffled once.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    key = F.hex(xxhash64(lit(seed), "text")) if key is None else coalesce(key, lit(""))
    sort_key = struct(key.alias("key"), shiftright(xxhash64("doc_id"), 1).alias("tie"))
    rows = wrap_rows(documents, position=sort_key, size=record_size())
    with scratch_table(rows.drop("row")) as keys:
        splitters, ranges, target_size = _plan_ranges(keys, num_shards, seed)
    tasks = dict(_assign_ranges_to_tasks(ranges, target_size))
    assignments = [tasks.get(range_index) for range_index in range(len(splitters) + 1)]
    assignment = _array_literal(
        assignments, "struct<task:int, shard:int, first_slot:bigint>"
    )[col("range")]
    assigned_rows = _with_range_index(rows, splitters).withColumn(
        "task", assignment["task"]
    )
    max_task_id = max((task["task"] for task in tasks.values()), default=0)
    rank = row_number().over(Window.partitionBy("task").orderBy("position"))
    return unwrap_rows(
        assigned_rows.repartitionById(max_task_id + 1, "task"),
        shard=assignment["shard"],
        slot=assignment["first_slot"] + rank - 1,
    )


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet partitioned by `shard` to a new directory, and read the rows back."""
    sharded.write.partitionBy("shard").parquet(output_dir)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def find_range_index(value: Column, splitters: Sequence, data_type: str) -> Column:
    """Count the sorted splitters at or below `value` using binary search. Null gives 0."""
    bounds = _array_literal(splitters, data_type)
    strides = [1 << power for power in reversed(range(len(splitters).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return when(get(bounds, index + stride - 1) <= value, index + stride).otherwise(
            index
        )

    return aggregate(_array_literal(strides, "int"), lit(0), advance)


def _array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal from one JSON string, to avoid sending each element separately."""
    return from_json(lit(json.dumps(values)), f"array<{data_type}>")


def _with_range_index(rows: DataFrame, splitters: Sequence[SortKey]) -> DataFrame:
    bounds = [{"key": key, "tie": tiebreaker} for key, tiebreaker in splitters]
    return rows.withColumn(
        "range", find_range_index(col("position"), bounds, _SORT_KEY_SCHEMA)
    )


def _assign_ranges_to_tasks(
    ranges: list[_Range], target_size: float
) -> Iterator[tuple[int, dict]]:
    """Group each shard's adjacent ranges into tasks of roughly `target_size` bytes."""
    task = {"task": -1, "shard": None}
    task_bytes = 0
    next_slot = defaultdict(int)
    for key_range in ranges:
        if (
            key_range.shard != task["shard"]
            or task_bytes + key_range.size / 2 > target_size
        ):
            first_slot = next_slot[key_range.shard]
            task_bytes = 0
            task = {
                "task": task["task"] + 1,
                "shard": key_range.shard,
                "first_slot": first_slot,
            }
        task_bytes += key_range.size
        next_slot[key_range.shard] += key_range.rows
        yield key_range.number, task


def _plan_ranges(
    keys: DataFrame, num_shards: int, seed: int
) -> tuple[list[SortKey], list[_Range], float]:
    """Return the splitters, the ranges they define, and the target range size in bytes."""
    splitters: list[SortKey] = []
    for iteration in count():
        indexed_keys = _with_range_index(keys, splitters)
        ranges = list(_measure_ranges(indexed_keys, num_shards))
        total_bytes = sum(key_range.size for key_range in ranges)
        min_ranges = max(
            get_parallelism(keys.sparkSession),
            min(total_bytes // TARGET_RANGE_BYTES, MAX_RANGES),
        )
        target_size = total_bytes / max(min_ranges, num_shards * _RANGES_PER_SHARD)
        intervals: list[float | None] = [None] * (len(splitters) + 1)
        for key_range in ranges:
            if (num_subranges := _subrange_count(key_range, target_size)) > 1:
                intervals[key_range.number] = (
                    key_range.size / num_subranges / _SAMPLES_PER_RANGE
                )
        if not any(intervals):
            return splitters, ranges, target_size
        samples = _sample_sort_keys(indexed_keys, intervals, seed + iteration)
        for key_range in ranges:
            for key, tiebreaker in _weighted_quantiles(
                samples[key_range.number], intervals[key_range.number]
            ):
                # Splitting on both sides of a key keeps its rows together and isolates hot keys.
                bounds = (
                    (_BEFORE_ALL_TIES, _AFTER_ALL_TIES)
                    if key_range.has_many_keys
                    else (tiebreaker, tiebreaker + 1)
                )
                splitters += [(key, bound) for bound in bounds]
        splitters = sorted(set(splitters))


def _measure_ranges(indexed_keys: DataFrame, num_shards: int) -> Iterator[_Range]:
    """Yield the non-empty ranges in order, each assigned to the shard containing its midpoint."""

    def has_multiple_values(column: str) -> Column:
        return F.min(xxhash64(column)) < F.max(xxhash64(column))

    range_stats = indexed_keys.groupBy("range").agg(
        F.count("*"),
        F.sum("size").alias("bytes"),
        has_multiple_values("position.key"),
        has_multiple_values("position"),
    )
    ranges = sorted(range_stats.collect())
    shard_size = sum(key_range.bytes for key_range in ranges) / num_shards
    offset = 0
    for key_range in ranges:
        start = offset / shard_size
        end = (offset + key_range.bytes) / shard_size
        shard = min(int((start + end) / 2), num_shards - 1)
        yield _Range(*key_range, shard, max(shard - start, end - shard - 1))
        offset += key_range.bytes


def _subrange_count(key_range: _Range, target_size: float) -> int:
    """Return the number of subranges to split a range into; 1 means no split."""
    if not key_range.is_divisible:
        return 1
    if key_range.size > 2 * target_size:
        return math.ceil(key_range.size / target_size)
    tolerance = TOLERANCE if key_range.has_many_keys else SINGLE_KEY_TOLERANCE
    return _NUM_SUBRANGES if key_range.overflow > tolerance else 1


def _sample_sort_keys(
    indexed_keys: DataFrame, intervals: list[float | None], seed: int
) -> dict[int, list]:
    """Sample about one sort key per `interval` bytes in each range, with its weight in bytes."""
    interval = _array_literal(intervals, "double")[col("range")]
    sizes = (
        indexed_keys.filter(interval.isNotNull())
        .groupBy("range", "position")
        .agg(F.sum("size"))
    )
    size = col("sum(size)")
    sampled = sizes.filter(uniform(seed, "position") * interval < size)
    weighted = sampled.select("range", "position", greatest(size, interval))
    samples = defaultdict(list)
    for range_index, sort_key, weight in weighted.collect():
        samples[range_index].append((tuple(sort_key), weight))
    return samples


def _weighted_quantiles(
    sample: list[tuple[SortKey, float]], interval: float | None
) -> Iterator[SortKey]:
    cumulative_weight = 0.0
    for sort_key, weight in sorted(sample):
        cumulative_weight += weight / interval
        if cumulative_weight >= _SAMPLES_PER_RANGE:
            yield sort_key
            cumulative_weight %= _SAMPLES_PER_RANGE
