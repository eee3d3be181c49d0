"""Streaming ingestion of review files and review rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from reviewloom.jobs import ingest
from reviewloom.operators.catalogue import deduplicate_books
from reviewloom.operators.comments import sentiment_count_exprs
from reviewloom.operators.dictionary import Dictionary
from reviewloom.operators.joins import filter_by_ids
from reviewloom.operators.reviews import extract_distinct_books, from_review_rows
from reviewloom.schemas import BOOK_FIELDS, REQUIRED_FIELDS
from reviewloom.sources.store import Store
from reviewloom.sources.uploaded_files import list_files, stream_file_listing
from reviewloom.streaming.runner import MicroBatch, Clock, LiveTable, StreamJob

_PROGRESS_COUNTS = ("total_records", "processed_records", "positive", "negative")


def _sum_progress(steps: DataFrame) -> DataFrame:
    sum_exprs = [
        coalesce(F.sum(count_col), lit(0)).alias(count_col)
        for count_col in _PROGRESS_COUNTS
    ]
    return steps.groupBy("upload_id").agg(*sum_exprs)


UPLOAD_PROGRESS = LiveTable("upload_progress", _sum_progress)


def build_inbox_job(
    store: Store,
    inbox_dir: str,
    dictionary: Dictionary,
    clock: Clock,
    archive: str | None = None,
) -> StreamJob:
    """Build a job that ingests new files in `inbox_dir`, recording each as completed or failed.

    Each batch loads all pending files, with the same result as loading them sequentially, oldest
    first. Files must be moved into the inbox atomically. If `archive` is set, Spark moves processed
    files to that directory.
    """
    files_df = stream_file_listing(store.spark, inbox_dir, archive)

    def ingest_batch(batch: MicroBatch) -> None:
        # The stream skips empty and `_`-prefixed files, but each still needs an upload record.
        is_skipped = (col("size_bytes") == 0) | col("path").rlike("/_[^/]*$")
        listing_df = (
            list_files(store.spark, inbox_dir)
            .filter(is_skipped)
            .union(batch.rows.filter(~is_skipped))
        )
        ingest.ingest_listing(store, listing_df, dictionary, clock())

    return StreamJob(store, "inbox", files_df, ingest_batch)


def enrichment_job(
    store: Store, review_rows: DataFrame, dictionary: Dictionary, clock: Clock
) -> StreamJob:
    """Build a job that stores valid reviews as enriched comments.

    All rows, valid or not, are counted in `UPLOAD_PROGRESS`.
    """

    def enrich_batch(batch: MicroBatch) -> None:
        comments_df = ingest.append_comments(
            store, batch.rows, dictionary, clock(), batch.name
        )
        input_counts_df = batch.rows.groupBy("upload_id").agg(
            count("*").alias("total_records")
        )
        sentiment_counts_df = comments_df.groupBy("upload_id").agg(
            *sentiment_count_exprs()
        )
        progress_df = sentiment_counts_df.withColumnRenamed(
            "total", "processed_records"
        ).unionByName(input_counts_df, allowMissingColumns=True)
        UPLOAD_PROGRESS.merge(store, progress_df, batch)

    reviews_df = from_review_rows(review_rows).select(
        *ingest.REVIEW_KEY, *REQUIRED_FIELDS
    )
    return StreamJob(store, "enrichment", reviews_df, enrich_batch)


def catalogue_job(store: Store, review_rows: DataFrame) -> StreamJob:
    """Build a job that merges books from incoming reviews into the catalogue, preserving their ids.

    A book added by this stream is updated if an earlier review of it arrives late. Books from any
    other source are never modified.
    """

    def merge_batch(batch: MicroBatch) -> None:
        incoming_df = extract_distinct_books(batch.rows, by=())
        existing_df = deduplicate_books(
            filter_by_ids(store.read("books"), "book_id", incoming_df)
        )
        keep_existing = col("first_review_id").isNull() | (
            col("first_review_id") <= col("seq")
        )
        existing_ids_df = existing_df.select(
            col("book_id").alias("held_id"), "first_review_id"
        )
        upserts_df = incoming_df.join(
            existing_ids_df,
            (incoming_df.book_id == existing_ids_df.held_id) & keep_existing,
            "left_anti",
        )
        entry_cols = {
            "first_review_id": col("seq"),
            "entry_id": store.new_id("books", "entry_id"),
        }
        store.append("books", upserts_df.withColumns(entry_cols), batch.name)

    books_df = from_review_rows(review_rows).select(*ingest.REVIEW_KEY, *BOOK_FIELDS)
    return StreamJob(store, "catalogue", books_df, merge_batch)
