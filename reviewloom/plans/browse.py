"""Batch queries that compute the site's page data for all books or requests at once."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from reviewloom.functions.arrays import or_empty
from reviewloom.functions.text import is_filled
from reviewloom.jobs import pages
from reviewloom.operators import catalogue, comments, search, tasks, uploads
from reviewloom.operators.joins import filter_by_ids, skew_join
from reviewloom.operators.requests import filter_by_route, get_target_ids
from reviewloom.plans.settings import AS_OF, SHOWCASE_SEED
from reviewloom.sources.store import Store
from reviewloom.sources.tables import read_table, read_tables


def _get_comment_list_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    normalized = requests.withColumns(
        {
            "book_id": col("target"),
            "sentiment_filter": comments.sentiment_filter(col("sentiment")),
        }
    )
    return filter_by_route(
        normalized, "book_comments", "book_id", "sentiment_filter", *extra_cols
    )


def search_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books matching each search pattern, with their comment counts.

    Invalid patterns match nothing and are written to the `invalid_searches` table.
    """
    store = Store.scratch(spark, data_dir)
    searches = store.read("site_requests").filter(col("route") == "search")
    matches, invalid = search.search_books(store.read("books"), searches)
    store.replace("invalid_searches", invalid)
    return catalogue.with_comment_counts(matches, store.read("book_comments")).select(
        "keyword", "book_id", "book_title", "author", "comment_count"
    )


def sample_books(
    spark: SparkSession, data_dir: str, seed: int = SHOWCASE_SEED
) -> DataFrame:
    """Return eight randomly sampled books with their comment counts, shown for an empty search."""
    books, comments_df = read_tables(spark, data_dir, "books", "book_comments")
    sampled = catalogue.sample_books(books, seed)
    return catalogue.with_comment_counts(
        sampled, filter_by_ids(comments_df, "book_id", sampled)
    ).select(
        "book_id", "book_title", "author", "cover_url", "pub_year", "comment_count"
    )


def book_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalogue row with its book's comment count."""
    with_counts = catalogue.with_comment_counts(
        *read_tables(spark, data_dir, "books", "book_comments")
    )
    return with_counts.select("entry_id", "book_id", "book_title", "comment_count")


def book_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's details, sentiment counts, top 50 labels and first five comments."""
    return comments.build_book_profiles(
        *read_tables(spark, data_dir, "books", "book_comments")
    )


def serve_book_pages(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the page data for each book request, or the failure reason in `outcome`."""
    store = Store.scratch(spark, data_dir)
    requests = store.read("site_requests")
    book_pages = pages.get_book_pages(
        store, get_target_ids(requests, "book_detail", "book_id"), now
    )
    book_requests = filter_by_route(requests, "book_detail", "target")
    joined = skew_join(
        book_requests, book_pages.withColumn("target", col("book_id")), "target", "left"
    )
    error = when(~is_filled("target"), "no_id").when(isnull("book_id"), "not_found")
    page_cols = [
        when(error.isNull(), col(name)).alias(name) for name in book_pages.columns
    ]
    return joined.select(
        "request_id", error.otherwise("ok").alias("outcome"), *page_cols
    )


def serve_upload_pages(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the upload record, books and tag cloud for each upload details request."""
    store = Store.scratch(spark, data_dir)
    requests = store.read("site_requests")
    upload_pages = pages.get_upload_pages(
        store, get_target_ids(requests, "upload_details", "upload_id"), now
    )
    upload_requests = filter_by_route(requests, "upload_details", "target")
    joined = skew_join(
        upload_requests,
        upload_pages.withColumn("target", col("upload_id")),
        "target",
        "left",
    )
    is_found = isnotnull("upload_id").alias("found")
    return joined.select(
        "request_id", is_found, *upload_pages.drop("upload_id").columns
    )


def book_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive and negative shares for each book's sentiment chart."""
    return comments.compute_sentiment_shares(
        *read_tables(spark, data_dir, "books", "book_comments")
    )


def filter_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching comments for each requested book and sentiment filter."""
    requests, comments_df = read_tables(
        spark, data_dir, "site_requests", "book_comments"
    )
    return comments.filter_comments(
        comments_df, _get_comment_list_requests(requests)
    ).select("sentiment_filter", "row_id", "book_id", "comment_id", "sentiment")


def page_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of comments for each request, newest first."""
    requests, *tables = read_tables(
        spark, data_dir, "site_requests", "books", "book_comments"
    )
    return comments.paginate_comments(
        _get_comment_list_requests(requests, "page", "per_page"), *tables
    ).select(
        "request_id",
        "position",
        "row_id",
        "total",
        "content",
        col("sentiment").alias("sentiment_text"),
        or_empty("labels").alias("tags"),
    )


def upload_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogued books listed by each upload."""
    upload_books = catalogue.join_upload_books(
        *read_tables(spark, data_dir, "uploads", "books")
    )
    return upload_books.select(
        "upload_id",
        "book_id",
        "filename",
        "listed_ids",
        "book_title",
        "author",
        "publisher",
    )


def upload_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all uploads formatted for the history page, numbered newest first."""
    return uploads.build_upload_history(read_table(spark, data_dir, "uploads")).select(
        "upload_id",
        "position",
        "filename",
        "size_text",
        "status",
        "queue_position",
        "upload_time",
        "last_updated",
        "total_records",
        "processed_records",
        "error_message",
    )


def session_upload_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of the uploads tracked by each browser session."""
    requests, uploads_df = read_tables(spark, data_dir, "site_requests", "uploads")
    sessions = filter_by_route(requests, "session_history", "upload_ids")
    return uploads.session_history(sessions, uploads_df).select(
        "request_id",
        "upload_id",
        "position",
        "filename",
        "size_text",
        "status",
        "upload_time",
        "queue_position",
    )


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the title and one detail field of each requested book, upload or writing task."""
    requests, books, uploads_df, generation_log = read_tables(
        spark, data_dir, "site_requests", "books", "uploads", "generation_log"
    )
    tables_by_route = {
        "book_detail": catalogue.deduplicate_books(books).select(
            "book_id", "book_title", "author"
        ),
        "upload_details": uploads_df.select("upload_id", "filename", "status"),
        "generation_result": tasks.current_tasks(generation_log).select(
            "task_id", "writing_type", "content"
        ),
    }
    lookup_dfs = [
        df.toDF("target", "title", "detail").withColumn("route", lit(route))
        for route, df in tables_by_route.items()
    ]
    lookup_requests = requests.filter(col("route").isin(*tables_by_route)).select(
        "request_id", "route", "target"
    )
    matches = skew_join(
        lookup_requests.distinct(),
        reduce(DataFrame.union, lookup_dfs),
        ["route", "target"],
    )
    return matches.select("request_id", "route", "target", "title", "detail")
