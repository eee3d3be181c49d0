"""Approximate aggregations using mergeable sketches, for corpora too large to count exactly."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from reviewloom.operators.clouds import mentions
from reviewloom.operators.ranking import top_k


def estimate_books_per_tag(comments: DataFrame, lg_config_k: int = 13) -> DataFrame:
    """Return each label's exact `total_count` and estimated distinct book count, `approx_books`.

    Tasks shuffle one HyperLogLog sketch per label instead of one row per label and book. The
    standard error is 1.04 / sqrt(2 ** lg_config_k). Sketches for rare labels stay small and exact.
    """
    approx_books = hll_sketch_estimate(hll_sketch_agg(xxhash64("book_id"), lg_config_k))
    return (
        mentions(comments)
        .groupBy("name")
        .agg(count("*").alias("total_count"), approx_books.alias("approx_books"))
    )


def estimate_top_keywords(
    comments: DataFrame, k: int = 100, slots: int = 1 << 16
) -> DataFrame:
    """Estimate the `k` most frequent keywords, to within `1 / slots` of all occurrences.

    Each task keeps a summary of at most `slots` keywords, regardless of input cardinality. The top
    candidates from the merged summaries are recounted in a second pass, so each `approx_count` is
    exact, and only the selection among keywords with similar counts is approximate.
    """
    keywords = mentions(comments, "keywords").select("name")
    slots = max(slots, k)
    summaries = keywords.mapInArrow(
        partial(_build_misra_gries_summary, slots), "name string, count long"
    )
    merged = summaries.groupBy("name").agg(F.sum("count").alias("count"))
    candidates = (
        merged.orderBy(desc("count"), xxhash64("name")).limit(slots).select("name")
    )
    counts = keywords.join(broadcast(candidates), "name").groupBy("name").count()
    candidate_counts = counts.withColumnRenamed("count", "approx_count")
    return top_k(candidate_counts, [desc("approx_count"), "name"], k, rank="tag_rank")


def _build_misra_gries_summary(
    slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary, which undercounts by at most `1 / slots` of all rows."""
    summary = pa.schema({"name": pa.string(), "count": pa.int64()}).empty_table()
    for batch in batches:
        occurrences = pa.table(
            [batch["name"], pa.repeat(1, len(batch))], summary.schema.names
        )
        grouped = pa.concat_tables([summary, occurrences]).group_by(
            "name", use_threads=False
        )
        summary = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        if len(summary) > slots:
            names, counts = summary.sort_by([("count", "descending")]).columns
            decremented = pc.subtract(counts[:slots], counts[slots])
            summary = pa.table([names[:slots], decremented], summary.schema.names)
    yield from summary.to_batches()
