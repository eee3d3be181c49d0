"""Operators for incoming reviews, keyed by `(upload_id, seq)` because comment ids may repeat."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    length,
    when,
)

from reviewloom.functions.text import is_filled
from reviewloom.operators.dictionary import Dictionary
from reviewloom.operators.enrichment import with_lexicon_sentiment
from reviewloom.operators.ranking import first_per_key
from reviewloom.schemas import BOOK_FIELDS, POSITIVE, REQUIRED_FIELDS

STAR_RATINGS = ("1", "2", "3", "4", "5")


def from_review_rows(review_rows: DataFrame) -> DataFrame:
    """Add the `seq` key to the `review_rows` table, using `review_id` as the row order."""
    return review_rows.withColumn("seq", col("review_id"))


def is_valid() -> Column:
    """Check that all required fields are non-null. Blank text counts as present."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the reviews that have all required fields."""
    return reviews.filter(is_valid())


def with_validity(reviews: DataFrame) -> DataFrame:
    """Add `is_valid` and `missing_fields`, a comma-separated list of null required fields."""
    missing = concat_ws(",", *(when(isnull(name), name) for name in REQUIRED_FIELDS))
    return reviews.withColumns({"is_valid": is_valid(), "missing_fields": missing})


def extract_distinct_books(
    reviews: DataFrame, by: Sequence[str] = ("upload_id",)
) -> DataFrame:
    """Return each book's first row within `by`, including invalid reviews that have a `book_id`."""
    books = reviews.select("upload_id", "seq", *BOOK_FIELDS).filter(
        col("book_id").isNotNull()
    )
    return first_per_key(books, [*by, "book_id"], ["seq"])


def compute_upload_volumes(reviews: DataFrame) -> DataFrame:
    """Count the rows, distinct books and content code points in each upload."""
    return reviews.groupBy("upload_id").agg(
        count("*").alias("stored_rows"),
        count_distinct("book_id").alias("books"),
        F.sum(length("content")).alias("content_chars"),
    )


def sentiment_by_rating(reviews: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Aggregate the lexicon sentiment of valid, non-blank reviews by star rating."""
    texts = (
        filter_valid_reviews(reviews)
        .filter(is_filled("content"))
        .select("rating", "content")
    )
    stars = when(col("rating").isin(*STAR_RATINGS), col("rating")).otherwise("other")
    total = count("*")
    positive = count_if(col("sentiment") == POSITIVE)
    return (
        with_lexicon_sentiment(texts, dictionary)
        .groupBy(stars.alias("stars"))
        .agg(
            total.alias("reviews"),
            positive.alias("positive"),
            (total - positive).alias("negative"),
            (positive / total).alias("positive_share"),
        )
    )
