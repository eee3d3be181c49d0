"""Build per-upload tag clouds from all comments on the books each upload lists.

A popular book has many labels and is listed by a large share of the uploads, so joining uploads
directly to labels would be quadratic. These *wide* books are joined in two phases that produce
the same result, following the threshold algorithm of Cao and Wang (2004):

1. If one of an upload's books has `size` labels that occur at least `cutoff` times, a label needs
   `cutoff - 1` occurrences to enter the cloud, because the two ratios in its score contribute less
   than two occurrences do. A label found only in the upload's `w` wide books must therefore occur
   at least `(cutoff - 1) / w` times in one of them. Those labels, plus all labels of the other
   books, are the candidates.
2. The candidates' remaining low-frequency counts in wide books are looked up by book and name.

Treating another book as wide avoids joining all its labels but adds one lookup per candidate.
Each upload uses the number of wide books that minimizes this cost; the result is unaffected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    min_by,
    row_number,
    sequence,
    try_divide,
    when,
)

from reviewloom.operators.catalogue import book_ids
from reviewloom.operators.clouds import aggregate_book_tag_counts
from reviewloom.operators.joins import filter_by_ids, choose_join_hint, skew_join
from reviewloom.operators.ranking import top_k
from reviewloom.operators.uploads import explode_book_ids
from reviewloom.session import materialize

CLOUD_SIZE = 100
WIDE_BOOK_LABEL_THRESHOLD = 500

# Weights, in tenths, for a label's occurrence count, positive ratio and book coverage.
COUNT_WEIGHT = 4
POSITIVE_WEIGHT = 3
BOOK_WEIGHT = 3


def build_upload_tag_clouds(
    uploads: DataFrame,
    book_counts: DataFrame,
    size: int = CLOUD_SIZE,
    wide_threshold: int = WIDE_BOOK_LABEL_THRESHOLD,
) -> DataFrame:
    """Return each upload's top labels by the unscaled score `0.4 n + 0.3 p / n + 0.3 b / B`.

    A label occurs `n` times, `p` of them in positive comments, in `b` of the `B` listed books.
    `book_counts` comes from `count_tags_by_book` and is read three times, so materialize it first.
    """
    counts = book_counts.withColumn("tier", _log2_bucket(col("total_count")))
    buckets = materialize(
        _get_candidate_buckets(uploads, counts, size, max(size, wide_threshold))
    )
    hint = choose_join_hint(buckets)
    frequent = skew_join(counts, hint(buckets), ["book_id", "tier"])

    pruned_books = buckets.filter("first_tier > 0 AND tier = first_tier").drop("tier")
    candidates = frequent.filter("skips_labels").select("upload_id", "name").distinct()
    lookup_keys = skew_join(candidates, hint(pruned_books), "upload_id")
    wide_counts = filter_by_ids(counts, "book_id", hint(book_ids(pruned_books)))
    rare = skew_join(lookup_keys, wide_counts, ["book_id", "name"]).filter(
        "tier < first_tier"
    )

    return _rank_tags(
        aggregate_book_tag_counts(
            frequent.unionByName(rare), ["upload_id", "listed_ids"]
        ),
        size,
    )


def _log2_bucket(count: Column) -> Column:
    """Return `floor(log2(count))`, so that `count >= threshold` can run as an equi-join."""
    return length(F.bin(greatest(count, lit(1)))) - 1


def _get_candidate_buckets(
    uploads: DataFrame, counts: DataFrame, size: int, wide_threshold: int
) -> DataFrame:
    """Return one row per upload, listed book and count bucket (`tier`) of candidate labels."""
    histogram = counts.groupBy("book_id", "total_count", "tier").count()
    running_count = F.sum("count").over(
        Window.partitionBy("book_id").orderBy(desc("total_count"))
    )
    book_stats = (
        histogram.withColumn("as_frequent", running_count)
        .groupBy("book_id")
        .agg(
            F.sum("count").alias("labels"),
            F.max(when(col("as_frequent") >= size, col("total_count"))).alias("cutoff"),
            F.max("tier").alias("last_tier"),
        )
    )
    by_upload = Window.partitionBy("upload_id")
    widest_first = by_upload.orderBy(desc("labels"), "book_id")
    rank = row_number().over(widest_first)
    is_wide = col("labels") > wide_threshold
    remaining_labels = F.sum("labels").over(by_upload) - F.sum("labels").over(
        widest_first
    )
    cost = when(is_wide, (rank + 1.0) * (remaining_labels + rank * float(size)))
    min_cost_rank = min_by("place", "cost").over(by_upload)
    min_count = ceil(
        try_divide(
            F.max("cutoff").over(by_upload) - 1, count_if("wide").over(by_upload)
        )
    )
    min_bucket = least(_log2_bucket(min_count), "last_tier")
    return (
        skew_join(explode_book_ids(uploads), book_stats, "book_id")
        .withColumns({"place": rank, "cost": cost})
        .withColumn("wide", is_wide & (col("place") <= min_cost_rank))
        .withColumn("first_tier", when(col("wide"), min_bucket).otherwise(0))
        .withColumn("skips_labels", F.max("first_tier").over(by_upload) > 0)
        .withColumn("tier", explode(sequence("first_tier", "last_tier")))
        .drop("labels", "place", "cost", "wide", "cutoff", "last_tier")
    )


def _rank_tags(counts: DataFrame, size: int) -> DataFrame:
    n, p, b, num_listed = map(
        col, ("total_count", "positive_count", "book_count", "listed_ids")
    )
    # `10 * B * value` equals `integer_part + remainder / n`. Long division computes the fraction to
    # 76 bits, enough to order any two distinct scores as long as `n` stays below 2 ** 38.
    quotient, remainder = _divmod(POSITIVE_WEIGHT * p * num_listed, n)
    integer_part = COUNT_WEIGHT * n * num_listed + BOOK_WEIGHT * b + quotient
    high_bits, remainder = _divmod(remainder * 2**23, n)
    order = [integer_part.desc(), high_bits.desc(), (remainder / n).desc(), "name"]
    top_tags = top_k(counts, order, size, ["upload_id"], "tag_rank")
    value = (
        COUNT_WEIGHT * n + POSITIVE_WEIGHT * p / n + BOOK_WEIGHT * b / num_listed
    ) / 10
    return top_tags.select("upload_id", "name", "tag_rank", value.alias("value"))


def _divmod(dividend: Column, divisor: Column) -> tuple[Column, Column]:
    return call_function("div", dividend, divisor), dividend % divisor
