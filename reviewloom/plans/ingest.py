"""Queries that ingest uploaded files and scanned reviews into the store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewloom.jobs import ingest, upload_queue
from reviewloom.operators import id_clashes, reviews
from reviewloom.plans.inputs import load_dictionary, load_reviews, stage_upload_files
from reviewloom.plans.settings import AS_OF
from reviewloom.schemas import BOOK_FIELDS, REVIEW_FIELDS
from reviewloom.sources.review_files import ReviewFiles, check_headers
from reviewloom.sources.store import Store
from reviewloom.sources.tables import read_table
from reviewloom.sources.uploaded_files import spool_and_list_files

_OUTCOME = ("file_id", "status", "failure", *ingest.UPLOAD_COUNTS)


def _read_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spool_and_list_files(read_table(spark, data_dir, "upload_files"))


def ingest_review_files(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Ingest all uploaded files as books and enriched comments, and return each file's outcome."""
    store = Store.scratch(spark, data_dir)
    dictionary = load_dictionary(spark, data_dir)
    records = ingest.ingest_files(
        store, stage_upload_files(spark, data_dir), dictionary, now
    )
    return records.select(*_OUTCOME)


def register_uploads(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Enqueue the accepted files and return their queue positions."""
    store = Store.scratch(spark, data_dir)
    return upload_queue.register_uploads(
        store, _read_uploaded_files(spark, data_dir), now
    ).select(
        "file_id",
        "status",
        "size_bytes",
        "total_records",
        "book_ids",
        col("queue_position").cast("long"),
    )


def load_upload_queue(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Enqueue the uploaded files, process the queue, and return each queued file's outcome."""
    store = Store.scratch(spark, data_dir)
    upload_queue.register_uploads(store, _read_uploaded_files(spark, data_dir), now)
    return upload_queue.process_upload_queue(
        store, load_dictionary(spark, data_dir), now
    ).select(*_OUTCOME)


def resume_open_uploads(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Resume uploads left queued or processing by an interrupted run, and return their outcomes."""
    store = Store.scratch(spark, data_dir)
    dictionary = load_dictionary(spark, data_dir)
    reviews_df = load_reviews(spark, data_dir)
    return upload_queue.resume_pending_uploads(
        store, reviews_df, dictionary, now
    ).select(
        "upload_id", "turn", "status", "error_message", "processed_records", "new_books"
    )


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded files into one DataFrame, regardless of encoding or layout."""
    records = ingest.read_files(
        Store.scratch(spark), stage_upload_files(spark, data_dir)
    )
    return records.select("file_id", "seq", *REVIEW_FIELDS)


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's missing and extra columns relative to the review schema."""
    return check_headers(
        ReviewFiles(_read_uploaded_files(spark, data_dir)).manifest()
    ).select(
        "file_id", "conforms", "missing_required", "missing_optional", "extra_columns"
    )


def count_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's encoding, exact record count and size."""
    manifest = ReviewFiles(_read_uploaded_files(spark, data_dir)).manifest()
    return manifest.select("file_id", "encoding", "record_count", "size_bytes")


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming review and list its missing required fields."""
    results = ingest.validate(load_reviews(spark, data_dir)).verdicts
    return results.select("review_id", "upload_id", "is_valid", "missing_fields")


def distinct_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the books in each upload, keeping the first row for each book."""
    books = reviews.extract_distinct_books(load_reviews(spark, data_dir))
    return books.select("upload_id", *BOOK_FIELDS)


def load_book_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming books with new ids to the catalogue and return them."""
    new_books = ingest.append_books_from_reviews(
        Store.scratch(spark, data_dir), load_reviews(spark, data_dir)
    )
    return new_books.select(*BOOK_FIELDS, "upload_id")


def remap_book_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's book id after moving it off an id that another title holds."""
    reviews_df = load_reviews(spark, data_dir)
    books = read_table(spark, data_dir, "books")
    remapped = id_clashes.remap_conflicting_ids(
        reviews.extract_distinct_books(reviews_df), books
    )
    id_mapping = id_clashes.flag_remaining_conflicts(remapped, books)
    flag_cols = ("remapped", "still_conflicts")
    return id_clashes.with_final_ids(reviews_df, id_mapping, *flag_cols).select(
        "review_id", "book_id", *flag_cols
    )


def resolve_book_id_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each incoming book to the first id in its suffix chain not used by another title."""
    incoming_books = reviews.extract_distinct_books(load_reviews(spark, data_dir))
    resolved = id_clashes.resolve_suffix_chains(
        incoming_books, read_table(spark, data_dir, "books")
    )
    return resolved.select("upload_id", "book_id", "final_id", "suffixes", "catalogued")


def ingest_uploads_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest an upload backlog in one batch, assigning the same book ids as sequential ingestion."""
    store = Store.scratch(spark, data_dir)
    resolved = ingest.ingest_backlog(store, load_reviews(spark, data_dir))
    return resolved.filter(col("book_id").isNotNull()).select(
        "upload_id", "book_id", "final_id", "new_book", "raw_rows", "valid_rows"
    )


def upsert_upload_records(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the incoming uploads' counts and book ids, and return the merged upload records."""
    store = Store.scratch(spark, data_dir)
    records = ingest.merge_upload_records(store, load_reviews(spark, data_dir), now)
    return records.select(
        "upload_id", "status", "total_records", "processed_records", "book_ids"
    )
