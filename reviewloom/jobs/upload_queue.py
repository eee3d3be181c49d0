"""Two-phase ingestion: enqueue files immediately and process the queue later."""

import logging
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
)

from reviewloom.functions.arrays import or_empty
from reviewloom.functions.formatting import timestamp_literal
from reviewloom.jobs import ingest
from reviewloom.operators import id_clashes
from reviewloom.operators.dictionary import Dictionary
from reviewloom.operators.joins import (
    broadcast_if_small,
    filter_by_ids,
    skew_join,
    with_exists_flag,
    without,
)
from reviewloom.operators.ranking import first_per_key, with_row_number
from reviewloom.operators.reviews import is_valid
from reviewloom.schemas import (
    COMPLETED,
    FAILED,
    TERMINAL_STATUSES,
    PROCESSING,
    QUEUED,
    REJECTED,
    REQUIRED_FIELDS,
)
from reviewloom.session import materialize, scratch_table
from reviewloom.sources import review_files
from reviewloom.sources.review_files import ReviewFiles
from reviewloom.sources.store import Store

# Columns required to check book ids for conflicts. The rest are only needed at load time.
REQUIRED_QUEUE_COLUMNS = ("book_id", "book_title")
STAGING_TABLE = "staged_reviews"

# Failure reasons for uploads whose file was already accepted.
NO_INPUT, ERROR = "no_input", "error"

# If more uploads than this raise an error in one run, assume a systemic failure, not bad data.
MAX_FAILED_ATTEMPTS = 3

_MAX_ERROR_MESSAGE_CHARS = 500

logger = logging.getLogger(__name__)


def register_uploads(store: Store, listing: DataFrame, now: datetime) -> DataFrame:
    """Enqueue valid files: stage their rows with remapped ids, then create their upload records.

    Returns one row per file: its upload record, or status `rejected` with `failure` and
    `error_message`. Rejections are also written to the `refused_files` table.
    """
    files = ReviewFiles(listing)
    failure = review_files.failure(REQUIRED_QUEUE_COLUMNS)
    existing_uploads = store.read("uploads")

    with scratch_table(
        without(files.records(failure.isNull()), "upload_id", existing_uploads)
    ) as reviews:
        claims = id_clashes.build_book_id_claims(reviews)
        resolved_claims = materialize(
            id_clashes.remap_conflicting_ids(claims, store.read("books"))
        )
        ingest.stage_reviews(store, id_clashes.with_final_ids(reviews, resolved_claims))

    accepted_files = files.manifest().filter(failure.isNull())
    queued_count = existing_uploads.agg(count_if(col("status") == QUEUED)).scalar()
    queued_columns = {
        "status": lit(QUEUED),
        "queue_position": queued_count + col("position"),
        "total_records": col("record_count"),
        "processed_records": lit(0),
        "book_ids": or_empty("book_ids"),
        "missing_columns": review_files.missing_columns(REQUIRED_FIELDS),
        "last_updated": timestamp_literal(now),
    }
    new_uploads = with_row_number(
        without(accepted_files, "upload_id", existing_uploads), ["upload_id"]
    )
    uploads_with_totals = new_uploads.join(
        id_clashes.compute_upload_totals(resolved_claims), "upload_id", "left"
    )
    store.append("uploads", uploads_with_totals.withColumns(queued_columns))

    rejected_files = ingest.report_rejected_files(store, files, REQUIRED_QUEUE_COLUMNS)
    return filter_by_ids(
        store.read("uploads"), "upload_id", accepted_files
    ).unionByName(
        rejected_files.withColumn("status", lit(REJECTED)), allowMissingColumns=True
    )


def process_upload_queue(
    store: Store,
    dictionary: Dictionary,
    now: datetime,
    max_faults: int = MAX_FAILED_ATTEMPTS,
) -> DataFrame:
    """Load the pending uploads whose input is staged; return their final records.

    Book ids were already resolved during staging. An upload is marked failed if it is missing a
    required column or raises an error. If more than `max_faults` uploads raise, an outage is
    assumed: the job aborts, and those uploads stay pending with their staged input.
    """
    return _load_uploads(
        store,
        _get_pending_uploads(store).filter("has_input"),
        dictionary,
        now,
        max_faults,
    )


def resume_pending_uploads(
    store: Store,
    reviews: DataFrame,
    dictionary: Dictionary,
    now: datetime,
    max_faults: int = MAX_FAILED_ATTEMPTS,
) -> DataFrame:
    """Finish all queued or processing uploads after an interruption; return their records.

    An upload is loaded from its staged input, falling back to its rows in `reviews`, and fails if
    it has neither. Rows are staged with their final ids first, so ids are stable across restarts.
    Errors are handled as in `process_upload_queue`. The `turn` column gives the processing order.
    """
    unstaged_reviews = filter_by_ids(
        reviews, "upload_id", _get_pending_uploads(store).filter("NOT has_input")
    )
    resolved_claims = id_clashes.remap_conflicting_ids(
        id_clashes.build_book_id_claims(unstaged_reviews), store.read("books")
    )
    ingest.stage_reviews(
        store, id_clashes.with_final_ids(unstaged_reviews, resolved_claims)
    )
    return _load_uploads(
        store, _get_pending_uploads(store), dictionary, now, max_faults
    )


def _get_pending_uploads(store: Store) -> DataFrame:
    """Return pending uploads with a `has_input` flag, true for a validated file even if empty."""
    records = store.read("uploads").filter(col("status").isin(QUEUED, PROCESSING))
    flagged = with_exists_flag(
        records, store.read(STAGING_TABLE).select("upload_id").distinct(), "has_input"
    )
    return flagged.withColumn(
        "has_input", col("has_input") | isnotnull("missing_columns")
    )


def _load_uploads(
    store: Store,
    uploads: DataFrame,
    dictionary: Dictionary,
    now: datetime,
    max_faults: int,
) -> DataFrame:
    """Load uploads in order: those already in progress first, then oldest first.

    All uploads are attempted as one batch. On error, the batch is bisected recursively to isolate
    the failing uploads. These are marked failed last, once it is known that there are no more
    than `max_faults` of them.
    """
    order_by = [col("status") != PROCESSING, "upload_time", "upload_id"]
    queue = materialize(with_row_number(uploads, order_by, into="turn"))
    processing_columns = {
        "status": lit(PROCESSING),
        "last_updated": timestamp_literal(now),
    }
    store.upsert("uploads", queue.withColumns(processing_columns), "upload_id")
    failed_uploads: list[DataFrame] = []

    def load_range(first: int, last: int) -> None:
        batch = queue.filter(col("turn").between(first, last)).drop("queue_position")
        try:
            records = _append_upload_data(store, batch, dictionary, now)
        except (PySparkException, Py4JJavaError) as error:
            if first < last:
                load_range(first, (first + last) // 2)
                load_range((first + last) // 2 + 1, last)
                return
            if first > last or len(failed_uploads) == max_faults:
                raise
            logger.exception("The upload of turn %d could not be loaded", first)
            message = f"{type(error).__name__}: {str(error).strip()}"[
                :_MAX_ERROR_MESSAGE_CHARS
            ]
            error_columns = {"failure": lit(ERROR), "error_message": lit(message)}
            failed_uploads.append(batch.withColumns(error_columns))
        else:
            _finalize_uploads(store, records, now)

    load_range(1, queue.count())
    for records in failed_uploads:
        _finalize_uploads(store, records, now)
    finished_uploads = store.read("uploads").filter(
        col("status").isin(*TERMINAL_STATUSES)
    )
    store.delete(
        STAGING_TABLE, finished_uploads.select("upload_id")
    )  # Also cleans up interrupted runs
    return finished_uploads.join(queue.select("upload_id", "turn"), "upload_id")


def _append_upload_data(
    store: Store, queue: DataFrame, dictionary: Dictionary, now: datetime
) -> DataFrame:
    """Append the uploads' books and comments; return their records with counts or a `failure`."""
    schema_failure = when(size("missing_columns") > 0, review_files.MISSING_COLUMNS)
    failure = when(~col("has_input"), NO_INPUT).otherwise(schema_failure)
    valid_uploads = broadcast_if_small(
        queue.filter(failure.isNull()).select("upload_id", "turn")
    )
    reviews = skew_join(store.read(STAGING_TABLE), valid_uploads, "upload_id")

    book_rows = reviews.filter(col("book_id").isNotNull()).drop("content")
    ingest.append_books(store, first_per_key(book_rows, ["book_id"], ["turn", "seq"]))
    ingest.append_comments(store, reviews, dictionary, now)

    review_counts = reviews.groupBy("upload_id").agg(
        count("*").alias("staged_rows"),
        count_if(is_valid()).alias("processed_records"),
        sort_array(collect_set("book_id")).alias("staged_ids"),
    )
    new_book_counts = (
        store.read("books").groupBy("upload_id").agg(count("*").alias("new_books"))
    )
    rejection_message = review_files.error_message(failure, col("missing_columns"))
    result_columns = {
        "failure": failure,
        "error_message": when(failure == NO_INPUT, "the input is gone").otherwise(
            rejection_message
        ),
        "total_records": greatest("total_records", "staged_rows"),
        "book_ids": array_union(or_empty("book_ids"), or_empty("staged_ids")),
    }
    return (
        queue.drop("processed_records", "new_books")
        .join(review_counts, "upload_id", "left")
        .join(new_book_counts, "upload_id", "left")
        .withColumns(result_columns)
    )


def _finalize_uploads(store: Store, records: DataFrame, now: datetime) -> None:
    succeeded = col("failure").isNull()
    count_columns = {name: when(succeeded, col(name)) for name in ingest.UPLOAD_COUNTS}
    status_columns = {
        "status": when(succeeded, COMPLETED).otherwise(FAILED),
        "last_updated": timestamp_literal(now),
    }
    store.upsert(
        "uploads",
        records.withColumns(count_columns | status_columns).fillna(0, [*count_columns]),
        "upload_id",
    )
