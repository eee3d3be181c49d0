"""Operators for upload records: listed books, upload history and cascading delete impact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    when,
)

from reviewloom.functions.arrays import size_or_zero
from reviewloom.functions.formatting import (
    format_or_dash,
    size_text,
    format_utc_timestamp,
)
from reviewloom.operators.joins import (
    filter_by_ids,
    skew_join,
    with_exists_flag,
    without,
)
from reviewloom.operators.ranking import with_row_number
from reviewloom.schemas import COMPLETED, QUEUED


def completed(uploads: DataFrame) -> DataFrame:
    """Filter to completed uploads, the only ones that have a tag cloud."""
    return uploads.filter(col("status") == COMPLETED)


def explode_book_ids(uploads: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per upload and distinct `book_id`; `listed_ids` is the raw array length."""
    # Compute the length before exploding so the array is not copied to every output row.
    with_size = uploads.withColumn("listed_ids", size_or_zero("book_ids"))
    ids = array_distinct(array_compact("book_ids"))
    return with_size.select(
        "upload_id", *extra_cols, "listed_ids", explode(ids).alias("book_id")
    )


def _newest_first_order() -> list[Column]:
    return [desc_nulls_last("upload_time"), desc("upload_id")]


def _format_for_display(uploads: DataFrame) -> DataFrame:
    return uploads.withColumns(
        {
            "filename": coalesce("filename", lit("")),
            "status": coalesce("status", lit("pending")),
            "size_text": size_text(coalesce("size_bytes", lit(0))),
            "upload_time": format_or_dash(format_utc_timestamp("upload_time")),
            "last_updated": format_or_dash(format_utc_timestamp("last_updated")),
            "total_records": format_or_dash(col("total_records")),
            "processed_records": format_or_dash(col("processed_records")),
            "error_message": format_or_dash(col("error_message")),
        }
    )


def build_upload_history(uploads: DataFrame) -> DataFrame:
    """Format all uploads for display, numbering them newest first in `position`.

    Queued uploads get their current queue position, starting at 2 because the running upload is 1.
    """
    queue = with_row_number(
        uploads.filter(col("status") == QUEUED).select("upload_id", "upload_time"),
        ["upload_time", "upload_id"],
        into="in_line",
    )
    history = with_row_number(uploads.drop("book_ids"), _newest_first_order())
    joined = history.join(queue.drop("upload_time"), "upload_id", "left").withColumn(
        "queue_position", coalesce(col("in_line") + 1, "queue_position")
    )
    return _format_for_display(joined.drop("in_line"))


def session_history(sessions: DataFrame, uploads: DataFrame) -> DataFrame:
    """Format the uploads in each request's `upload_ids` for display, numbered newest first."""
    requested = sessions.select(
        "request_id", explode(array_distinct("upload_ids")).alias("upload_id")
    )
    position = row_number().over(
        Window.partitionBy("request_id").orderBy(*_newest_first_order())
    )
    return _format_for_display(
        skew_join(requested, uploads, "upload_id").withColumn("position", position)
    )


def get_books_to_delete(uploads: DataFrame, upload_ids: DataFrame) -> DataFrame:
    """Return the books deleted with the given uploads, each attributed to its lowest `upload_id`."""
    upload_books = explode_book_ids(filter_by_ids(uploads, "upload_id", upload_ids))
    return upload_books.groupBy("book_id").agg(F.min("upload_id").alias("upload_id"))


def _count_rows_by_book(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("book_id").agg(count("*").alias(count_col))


def build_deletion_report(
    uploads: DataFrame, books: DataFrame, comments: DataFrame, upload_ids: DataFrame
) -> DataFrame:
    """Count the rows deleted with each upload, attributing shared rows to the lowest `upload_id`."""
    deleted_counts = (
        get_books_to_delete(uploads, upload_ids)
        .join(_count_rows_by_book(books, "book_rows"), "book_id", "left")
        .join(_count_rows_by_book(comments, "comment_rows"), "book_id", "left")
        .groupBy("upload_id")
        .agg(
            F.sum("book_rows").alias("book_rows"),
            F.sum("comment_rows").alias("comment_rows"),
        )
    )
    listed_counts = uploads.select(
        "upload_id", size_or_zero("book_ids").cast("long").alias("deleted_books")
    )
    count_cols = ["deleted_books", "book_rows", "comment_rows"]
    return (
        upload_ids.join(listed_counts, "upload_id", "left")
        .join(deleted_counts, "upload_id", "left")
        .select(
            "upload_id", col("deleted_books").isNotNull().alias("found"), *count_cols
        )
        .fillna(0, count_cols)
    )


def delete_side_effects(
    uploads: DataFrame, comments: DataFrame, upload_ids: DataFrame
) -> DataFrame:
    """Count lost and kept books and comments for other uploads affected by the deletion."""
    upload_books = explode_book_ids(without(uploads, "upload_id", upload_ids))
    flagged = with_exists_flag(
        upload_books, get_books_to_delete(uploads, upload_ids).select("book_id"), "lost"
    )
    is_lost = col("lost")
    comment_count = coalesce("comments", lit(0))
    return (
        skew_join(flagged, _count_rows_by_book(comments, "comments"), "book_id", "left")
        .groupBy("upload_id")
        .agg(
            count_if(is_lost).alias("lost_books"),
            count_if(~is_lost).alias("kept_books"),
            F.sum(when(is_lost, comment_count).otherwise(0)).alias("lost_comments"),
            F.sum(when(~is_lost, comment_count).otherwise(0)).alias("kept_comments"),
        )
        .filter(col("lost_books") > 0)
    )
