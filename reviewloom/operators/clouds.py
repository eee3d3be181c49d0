"""Tag clouds: the top-weighted labels or keywords for the corpus, a book or an author.

A cloud has one row per tag, with its `name`, one-based `tag_rank` and display `value`.
Ties are broken by ascending name, so results are deterministic.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode_outer

from reviewloom.operators.catalogue import book_ids, deduplicate_books
from reviewloom.operators.joins import skew_join
from reviewloom.operators.ranking import (
    ScaleRange,
    min_max_scale,
    sample_by_hash,
    top_k,
)
from reviewloom.schemas import POSITIVE


class CloudConfig(NamedTuple):
    """Weighting, size limit and scaling for a tag cloud.

    `weights` maps each count column to an integer factor, so that weights compare exactly.
    If `scale` is None, a tag's value is its unscaled weight.
    """

    weights: dict[str, int]
    size: int
    scale: ScaleRange | None = None

    def weight(self) -> Column:
        return sum(col(column) * factor for column, factor in self.weights.items())

    def order(self) -> list[Column]:
        return [self.weight().desc(), col("name")]


# Tag weights (in tenths when combining several counts), display ranges and cloud sizes.
REACH_WEIGHTS = {"total_count": 4, "positive_count": 3, "book_count": 3}
SENTIMENT_WEIGHTS = {"total_count": 6, "positive_count": 4}
COUNT_WEIGHTS = {"total_count": 1}
PERCENT_SCALE = ScaleRange(low=1, high=100, flat=50)
FONT_SIZE_SCALE = ScaleRange(low=12, high=60, flat=36)

GLOBAL_CLOUD_CONFIG = CloudConfig(REACH_WEIGHTS, 200, PERCENT_SCALE)
SENTIMENT_CLOUD_CONFIG = CloudConfig(SENTIMENT_WEIGHTS, 200, PERCENT_SCALE)
AUTHOR_CLOUD_CONFIG = CloudConfig(REACH_WEIGHTS, 50, PERCENT_SCALE)
BOOK_CLOUD_CONFIG = CloudConfig(COUNT_WEIGHTS, 50)
SCALED_BOOK_CLOUD_STYLE = CloudConfig(COUNT_WEIGHTS, 50, FONT_SIZE_SCALE)
KEYWORD_CLOUD_STYLE = CloudConfig(COUNT_WEIGHTS, 100, FONT_SIZE_SCALE)
TOP_TAGS_STYLE = CloudConfig(COUNT_WEIGHTS, 10)


def mentions(comments: DataFrame, source: str = "labels") -> DataFrame:
    """Explode the `source` array column into `name`, with one row per non-null element."""
    # With a plain `explode`, Spark would evaluate a derived array twice more to check if it is empty.
    return comments.withColumn("name", explode_outer(source)).filter(
        col("name").isNotNull()
    )


def tag_counts(
    comments: DataFrame, group_by: Sequence[str] = (), source: str = "labels"
) -> DataFrame:
    """Count each tag overall (`total_count`) and in positive comments (`positive_count`)."""
    return (
        mentions(comments, source)
        .groupBy(*group_by, "name")
        .agg(
            count("*").alias("total_count"),
            count_if(col("sentiment") == POSITIVE).alias("positive_count"),
        )
    )


def count_tags_by_book(comments: DataFrame) -> DataFrame:
    """Compute `tag_counts` per book, a small pre-aggregate that higher-level clouds roll up."""
    return tag_counts(comments, ["book_id"])


def aggregate_book_tag_counts(
    book_counts: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Sum per-book tag counts, adding the number of books (`book_count`) that have the tag."""
    return book_counts.groupBy(*group_by, "name").agg(
        F.sum("total_count").alias("total_count"),
        F.sum("positive_count").alias("positive_count"),
        count("book_id").alias("book_count"),
    )


def compute_tag_stats(comments: DataFrame) -> DataFrame:
    """Return each label's total count, positive count and distinct book count."""
    return aggregate_book_tag_counts(count_tags_by_book(comments))


def rank_cloud_tags(
    counts: DataFrame, config: CloudConfig, group_by: Sequence[str] = ()
) -> DataFrame:
    """Select the top tags per group. Any scaling is computed over the selected tags only."""
    top_tags = top_k(counts, config.order(), config.size, group_by, "tag_rank")
    if config.scale is None:
        return top_tags.withColumn("value", config.weight().cast("double"))
    return min_max_scale(top_tags, config.weight(), config.scale, group_by)


def build_global_tag_cloud(
    comments: DataFrame, config: CloudConfig = GLOBAL_CLOUD_CONFIG
) -> DataFrame:
    """Rank the corpus's labels by total count, positive count and book count."""
    return rank_cloud_tags(compute_tag_stats(comments), config)


def build_sentiment_tag_cloud(
    comments: DataFrame, config: CloudConfig = SENTIMENT_CLOUD_CONFIG
) -> DataFrame:
    """Rank the corpus's labels by total and positive counts only, which saves one shuffle."""
    return rank_cloud_tags(tag_counts(comments), config)


def keyword_cloud(
    comments: DataFrame, config: CloudConfig = KEYWORD_CLOUD_STYLE
) -> DataFrame:
    """Return the most frequent keywords in the corpus."""
    return rank_cloud_tags(tag_counts(comments, source="keywords"), config)


def build_book_tag_clouds(
    comments: DataFrame, config: CloudConfig = BOOK_CLOUD_CONFIG
) -> DataFrame:
    """Return the most frequent labels for each book."""
    return rank_cloud_tags(count_tags_by_book(comments), config, ["book_id"])


def author_tag_clouds(
    books: DataFrame, comments: DataFrame, config: CloudConfig = AUTHOR_CLOUD_CONFIG
) -> DataFrame:
    """Return each author's top labels across the comments on all their catalogued books."""
    authors = deduplicate_books(books).select("book_id", "author").dropna()
    counts = skew_join(count_tags_by_book(comments), authors, "book_id")
    return rank_cloud_tags(
        aggregate_book_tag_counts(counts, ["author"]), config, ["author"]
    )


def recommended_tags(
    books: DataFrame,
    comments: DataFrame,
    seed: int,
    n_books: int = 5,
    config: CloudConfig = TOP_TAGS_STYLE,
) -> DataFrame:
    """Return the most frequent labels across the comments on a deterministic sample of books."""
    sampled_ids = sample_by_hash(book_ids(books), "book_id", seed, n_books).select(
        "book_id"
    )
    return rank_cloud_tags(
        tag_counts(skew_join(comments, sampled_ids, "book_id", "left_semi")), config
    )
