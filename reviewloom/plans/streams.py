"""Queries that run a streaming job over all available input and return the result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs.writing import DECISIONS_TABLE
from reviewloom.operators.catalogue import deduplicate_books
from reviewloom.operators.joins import skew_join
from reviewloom.plans.inputs import load_dictionary, stage_upload_files
from reviewloom.plans.settings import AS_OF
from reviewloom.schemas import BOOK_FIELDS
from reviewloom.sources.store import Store
from reviewloom.sources.tables import stream_table
from reviewloom.streaming import clouds, reviews, tasks


def ingest_inbox_stream(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Stage the uploaded files in an inbox, ingest it as a stream and return the new comments."""
    store = Store.scratch(spark, data_dir)
    inbox_dir = stage_upload_files(spark, data_dir)
    reviews.build_inbox_job(
        store, inbox_dir, load_dictionary(spark, data_dir), lambda: now
    ).drain()
    files = store.read("uploads").select("upload_id", "file_id").dropna()
    comments = skew_join(store.read("book_comments"), files, "upload_id")
    return comments.select("file_id", "seq", "book_id", "comment_id")


def stream_enrich_reviews(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Enrich and store streamed reviews, and return the running counts per upload."""
    store = Store.scratch(spark, data_dir)
    review_stream = stream_table(spark, data_dir, "review_rows")
    reviews.enrichment_job(
        store, review_stream, load_dictionary(spark, data_dir), lambda: now
    ).drain()
    return reviews.UPLOAD_PROGRESS.read(store)


def stream_catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert books from streamed reviews into the catalogue and return one row per book."""
    store = Store.scratch(spark, data_dir)
    reviews.catalogue_job(store, stream_table(spark, data_dir, "review_rows")).drain()
    return deduplicate_books(store.read("books")).select(
        *BOOK_FIELDS, "first_review_id"
    )


def stream_global_tag_cloud(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the global tag cloud, updated incrementally from the comment stream."""
    store = Store.scratch(spark, data_dir)
    comments = stream_table(spark, data_dir, "book_comments")
    clouds.global_cloud_job(store, comments, lambda: now).drain()
    cloud = clouds.GLOBAL.read(store)
    return cloud.select("name", "tag_rank", "value", "total_count", "book_count")


def stream_book_tag_clouds(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each book's tag cloud, refreshed whenever the book receives a comment."""
    store = Store.scratch(spark, data_dir)
    comments = stream_table(spark, data_dir, "book_comments")
    clouds.book_clouds_job(store, comments, lambda: now).drain()
    cloud = clouds.PER_BOOK.read(store).withColumnRenamed("total_count", "occurrences")
    return cloud.select("book_id", "name", "tag_rank", "occurrences")


def stream_daily_tag_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one tag cloud per comment ingestion date."""
    store = Store.scratch(spark, data_dir)
    clouds.daily_clouds_job(
        store, stream_table(spark, data_dir, "book_comments")
    ).drain()
    cloud = clouds.DAILY_CLOUD.read(store)
    return cloud.select("cloud_date", "name", "tag_rank", "value", "total_count")


def stream_book_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running sentiment counts and latest ingestion time for each catalogued book."""
    store = Store.scratch(spark, data_dir)
    clouds.book_sentiment_job(
        store, stream_table(spark, data_dir, "book_comments")
    ).drain()
    return clouds.read_book_sentiment(store)


def stream_admit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed writing request's admission decision: a task or a rejection reason."""
    store = Store.scratch(spark, data_dir)
    tasks.admission_job(store, stream_table(spark, data_dir, "site_requests")).drain()
    return store.read(DECISIONS_TABLE)


def stream_generation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each task, maintained from its changelog stream."""
    store = Store.scratch(spark, data_dir)
    tasks.task_states_job(
        store, stream_table(spark, data_dir, "generation_log")
    ).drain()
    return tasks.TASK_STATES.read(store).drop("log_id")
