"""Book catalogue transformations. The table may contain duplicate books and null ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from reviewloom.operators.joins import skew_join
from reviewloom.operators.ranking import first_per_key, sample_by_hash
from reviewloom.operators.uploads import explode_book_ids
from reviewloom.schemas import BOOK_FIELDS


def book_ids(books: DataFrame) -> DataFrame:
    """Return the distinct non-null book ids."""
    return books.select("book_id").filter(col("book_id").isNotNull()).distinct()


def deduplicate_books(books: DataFrame) -> DataFrame:
    """Keep the first stored row per book, or for streamed books the earliest review's row."""
    order_by = [
        column for column in ("first_review_id", "entry_id") if column in books.columns
    ]
    return first_per_key(
        books.filter(col("book_id").isNotNull()), ["book_id"], order_by
    )


def with_comment_counts(books: DataFrame, comments: DataFrame) -> DataFrame:
    """Add `comment_count` by joining on `book_id`, with 0 for books without comments."""
    counts = comments.groupBy("book_id").agg(count("*").alias("comment_count"))
    return skew_join(books, counts, "book_id", "left").fillna({"comment_count": 0})


def sample_books(books: DataFrame, seed: int, n: int = 8) -> DataFrame:
    """Sample `n` books deterministically, deduplicating first so that duplicates add no bias."""
    return sample_by_hash(deduplicate_books(books), "book_id", seed, n)


def join_upload_books(uploads: DataFrame, books: DataFrame) -> DataFrame:
    """Return one row for each upload and each catalogued book it lists."""
    unique_books = deduplicate_books(books).select(*BOOK_FIELDS)
    return skew_join(explode_book_ids(uploads, "filename"), unique_books, "book_id")


def with_duplicate_counts(unique_books: DataFrame, books: DataFrame) -> DataFrame:
    """Add each deduplicated book's counts of duplicate rows and conflicting titles in `books`."""
    counts = books.groupBy("book_id").agg(
        count("*").alias("rows"), count_distinct("book_title").alias("titles")
    )
    return unique_books.join(counts, "book_id").select(
        *unique_books.columns,
        (col("rows") - 1).alias("dropped_rows"),
        (col("titles") - col("book_title").isNotNull().cast("long")).alias(
            "other_titles"
        ),
    )


def reconcile_books(
    books: DataFrame, comments: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Reconcile the three tables by book id to find orphaned records and duplicate comments."""
    count_dfs = [
        books.select("book_id", lit(1).alias("catalogue_rows")),
        explode_book_ids(uploads).select("book_id", lit(1).alias("upload_count")),
    ]
    combined = comments.groupBy("book_id", "comment_id").agg(
        count("*").alias("comment_rows"), (count("*") - 1).alias("repeated_comments")
    )
    for count_df in count_dfs:
        combined = combined.unionByName(count_df, allowMissingColumns=True)
    count_columns = (
        "catalogue_rows",
        "comment_rows",
        "repeated_comments",
        "upload_count",
    )
    is_uncatalogued = col("catalogue_rows") == 0
    has_comments = col("comment_rows") > 0
    state = (
        when(is_uncatalogued & has_comments, "orphan_comments")
        .when(is_uncatalogued, "listed_only")
        .when(col("upload_count") == 0, "unlisted")
        .when(~has_comments, "no_comments")
        .otherwise("ok")
    )
    return (
        combined.filter(col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(
            *(coalesce(F.sum(column), lit(0)).alias(column) for column in count_columns)
        )
        .withColumn("state", state)
    )
