"""Load reviews into the store: books first, then their comments, and the upload records last.

Books and comments record their source upload, and each step is idempotent. An upload counts as
loaded only once its record has a terminal status, so an interrupted run can safely be rerun.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
)

from reviewloom.functions.arrays import or_empty
from reviewloom.functions.formatting import timestamp_literal
from reviewloom.jobs.training import apply_models
from reviewloom.operators import id_clashes
from reviewloom.operators.catalogue import book_ids
from reviewloom.operators.dictionary import Dictionary
from reviewloom.operators.enrichment import enrich
from reviewloom.operators.joins import (
    broadcast_if_small,
    filter_by_ids,
    skew_join,
    without,
)
from reviewloom.operators.ranking import with_running_sum
from reviewloom.operators.reviews import (
    extract_distinct_books,
    filter_valid_reviews,
    with_validity,
)
from reviewloom.schemas import (
    COMPLETED,
    FAILED,
    TERMINAL_STATUSES,
    QUEUED,
    REQUIRED_FIELDS,
)
from reviewloom.session import materialize, scratch_table, get_parallelism
from reviewloom.sources import review_files
from reviewloom.sources.review_files import ReviewFiles
from reviewloom.sources.store import Store
from reviewloom.sources.uploaded_files import list_files

REVIEW_KEY = ["upload_id", "seq"]
UPLOAD_COUNTS = ["total_records", "processed_records", "remapped_ids", "new_books"]
TASK_BYTES = 128 << 20

_STRETCH = ["upload_id", "stretch"]
_STRETCH_BITS = 16

logger = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """All reviews with their validation status, the valid reviews unchanged, and their count."""

    verdicts: DataFrame
    valid: DataFrame
    valid_count: int


class EnrichmentResult(NamedTuple):
    """The comments written by a run, with the counts of valid and processed reviews."""

    comments: DataFrame
    valid_count: int
    processed_count: int


def ingest_files(
    store: Store, path: str, dictionary: Dictionary, now: datetime
) -> DataFrame:
    """Ingest a CSV file or a directory of CSV files end to end; return their upload records."""
    listing = list_files(store.spark, path)
    ingest_listing(store, listing, dictionary, now)
    return filter_by_ids(store.read("uploads"), "upload_id", listing)


def ingest_listing(
    store: Store, listing: DataFrame, dictionary: Dictionary, now: datetime
) -> None:
    """Ingest the listed files that have no upload record with a terminal status.

    The result is the same as loading them sequentially, oldest first. An unreadable file is
    recorded as failed, with the reason, and none of its data is written.
    """
    finished_uploads = store.read("uploads").filter(
        col("status").isin(*TERMINAL_STATUSES)
    )
    files = ReviewFiles(without(listing, "upload_id", finished_uploads))
    if files.manifest().isEmpty():
        return
    with scratch_table(files.records(review_files.failure().isNull())) as reviews:
        resolved_claims = resolve_ids_and_append_books(store, reviews)
        append_comments(
            store, id_clashes.with_final_ids(reviews, resolved_claims), dictionary, now
        )
    validated_files = files.manifest().withColumns(
        {
            "failure": review_files.failure(),
            "missing_columns": review_files.missing_columns(REQUIRED_FIELDS),
        }
    )
    record_upload_results(
        store, validated_files, id_clashes.compute_upload_totals(resolved_claims), now
    )


def read_files(store: Store, path: str) -> DataFrame:
    """Return the records of all readable review files, regardless of file name.

    Rejected files are reported in the `refused_files` table, with their missing columns.
    """
    files = ReviewFiles(list_files(store.spark, path))
    report_rejected_files(store, files, REQUIRED_FIELDS, any_name=True)
    return files.records(review_files.failure(any_name=True).isNull())


def report_rejected_files(
    store: Store, files: ReviewFiles, required: Sequence[str], any_name: bool = False
) -> DataFrame:
    """Overwrite `refused_files` with this run's rejected files and reasons; return the table."""
    failure = review_files.failure(required, any_name)
    message = review_files.error_message(
        failure, review_files.missing_columns(required)
    )
    rejected_files = files.manifest().filter(failure.isNotNull())
    return store.replace(
        "refused_files",
        rejected_files.withColumns({"failure": failure, "error_message": message}),
    )


def validate(reviews: DataFrame) -> ValidationResult:
    """Classify reviews as valid or invalid. Having no valid reviews is not an error."""
    valid_reviews = filter_valid_reviews(reviews)
    result = ValidationResult(
        with_validity(reviews), valid_reviews, valid_reviews.count()
    )
    logger.info("%d reviews are valid", result.valid_count)
    return result


def ingest_backlog(store: Store, reviews: DataFrame) -> DataFrame:
    """Catalogue parsed uploads in order and stage their valid reviews; return resolved id claims."""
    resolved_claims = resolve_ids_and_append_books(store, reviews)
    stage_reviews(
        store, filter_valid_reviews(id_clashes.with_final_ids(reviews, resolved_claims))
    )
    new_uploads = without(
        id_clashes.compute_upload_totals(resolved_claims),
        "upload_id",
        store.read("uploads"),
    )
    queued_columns = {
        "status": lit(QUEUED),
        "processed_records": lit(0),
        "missing_columns": array(),
    }
    store.append("uploads", new_uploads.withColumns(queued_columns))
    return resolved_claims


def resolve_ids_and_append_books(store: Store, reviews: DataFrame) -> DataFrame:
    """Resolve book id conflicts in upload order and append new books; return resolved id claims."""
    claims = materialize(id_clashes.build_book_id_claims(reviews))
    resolved_claims = materialize(
        id_clashes.resolve_ids_in_upload_order(claims, store.read("books"))
    )
    append_books(store, id_clashes.new_books(resolved_claims))
    return resolved_claims


def append_books_from_reviews(store: Store, reviews: DataFrame) -> DataFrame:
    """Append the reviews' uncatalogued books without remapping ids; return the appended rows."""
    return append_books(store, extract_distinct_books(reviews, by=()))


def append_books(store: Store, books: DataFrame) -> DataFrame:
    """Append and return the books whose id is not in the catalogue. Expects one row per book."""
    new_books = without(books, "book_id", book_ids(store.read("books")))
    return store.append(
        "books", new_books.withColumn("entry_id", store.new_id("books", "entry_id"))
    )


def stage_reviews(store: Store, reviews: DataFrame) -> DataFrame:
    """Append reviews to `staged_reviews`, skipping any already staged; return the appended rows."""
    return store.append(
        "staged_reviews", store.not_stored("staged_reviews", reviews, REVIEW_KEY)
    )


def append_comments(
    store: Store,
    reviews: DataFrame,
    dictionary: Dictionary,
    now: datetime,
    batch: str | None = None,
) -> DataFrame:
    """Enrich and append the valid reviews that are not stored yet; return the new comments.

    New `row_id`s continue from the stored ones, ordered by upload and then by row, and may have
    gaps. They are derived from one offset per `seq` bucket (`stretch`) of an upload, which avoids
    sorting the text to assign them. The text is shuffled once, range-partitioned by book: a large
    book is spread over several tasks, and reading or deleting a book later touches few files.
    """
    texts = filter_valid_reviews(reviews).select(
        *REVIEW_KEY, "book_id", "comment_id", "content"
    )
    texts = store.not_stored("book_comments", texts, REVIEW_KEY)
    texts = texts.withColumn("stretch", shiftright("seq", _STRETCH_BITS))
    bucket_stats = texts.groupBy(*_STRETCH).agg(
        F.max("seq").alias("last_seq"),
        (F.max("seq") - F.min("seq") + 1).alias("ids"),
        F.sum(octet_length("content")).alias("bytes"),
    )
    offsets = broadcast_if_small(
        with_running_sum(bucket_stats, _STRETCH, "ids", "last_place")
    )
    text_bytes = offsets.agg(F.sum("bytes")).first()[0] or 0
    num_partitions = max(get_parallelism(store.spark), text_bytes // TASK_BYTES)
    partitioned_texts = (
        skew_join(texts, offsets, _STRETCH)
        .withColumn("place", expr("last_place - (last_seq - seq)"))
        .repartitionByRange(num_partitions, "book_id", "place")
        .sortWithinPartitions("book_id")
    )
    row_id = store.last_id("book_comments", "row_id") + col("place")
    metadata_columns = {"row_id": row_id, "ingested_at": timestamp_literal(now)}
    comments = enrich(partitioned_texts, dictionary).withColumns(metadata_columns)
    return store.append(
        "book_comments", apply_models(store, comments, dictionary), batch
    )


def enrich_reviews(
    store: Store, reviews: DataFrame, dictionary: Dictionary, now: datetime
) -> EnrichmentResult:
    """Validate, enrich and store reviews without remapping ids, and report the counts."""
    validation = validate(reviews)
    new_comments = append_comments(store, validation.valid, dictionary, now)
    result = EnrichmentResult(
        new_comments, validation.valid_count, new_comments.count()
    )
    logger.info(
        "Stored %d of %d valid reviews", result.processed_count, result.valid_count
    )
    return result


def record_upload_results(
    store: Store, files: DataFrame, totals: DataFrame, now: datetime
) -> None:
    """Upsert each file's final upload record from its nullable `failure` and `missing_columns`."""
    failure = col("failure")
    result_columns = {
        "status": when(failure.isNull(), COMPLETED).otherwise(FAILED),
        "error_message": review_files.error_message(failure, col("missing_columns")),
        "book_ids": or_empty("book_ids"),
        "last_updated": timestamp_literal(now),
    }
    records = files.join(totals, "upload_id", "left").fillna(0, UPLOAD_COUNTS)
    store.upsert("uploads", records.withColumns(result_columns), "upload_id")


def merge_upload_records(store: Store, reviews: DataFrame, now: datetime) -> DataFrame:
    """Mark the reviews' uploads completed, with their counts and book ids; return all records.

    Records that are already up to date are left unchanged, including `last_updated`.
    """
    resolved_claims = id_clashes.remap_conflicting_ids(
        id_clashes.build_book_id_claims(reviews), store.read("books")
    )
    fields = ("status", "total_records", "processed_records", "book_ids")
    updates = (
        id_clashes.compute_upload_totals(resolved_claims)
        .withColumn("status", lit(COMPLETED))
        .select("upload_id", struct(*fields).alias("outcome"))
        .join(
            reviews.groupBy("upload_id").agg(F.min("upload_time").alias("arrived")),
            "upload_id",
        )
    )
    incoming = col("outcome")
    existing = struct(*fields)
    is_changed = incoming.isNotNull() & ~incoming.eqNullSafe(existing)
    merged_columns = {
        field: when(is_changed, incoming[field]).otherwise(col(field))
        for field in fields
    }
    merged_columns["upload_time"] = coalesce("upload_time", "arrived")
    merged_columns["last_updated"] = when(is_changed, timestamp_literal(now)).otherwise(
        col("last_updated")
    )
    records = (
        store.read("uploads")
        .join(updates, "upload_id", "full")
        .withColumns(merged_columns)
    )
    return store.replace("uploads", records)
