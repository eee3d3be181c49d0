"""Assemble book and upload detail pages, processing only the requested books."""

from collections.abc import Collection
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from reviewloom.functions.arrays import collect_in_order, size_or_zero, or_empty
from reviewloom.jobs import cloud_cache
from reviewloom.operators import catalogue, comments, snapshots, uploads
from reviewloom.operators.joins import make_id_filter
from reviewloom.schemas import BOOK_FIELDS
from reviewloom.sources.store import Store

Ids = str | Collection[str] | DataFrame


def get_book_pages(store: Store, book_ids: Ids, now: datetime) -> DataFrame:
    """Return one row per requested book in the catalogue: details, counts, `preview` and cloud.

    Clouds are computed and cached on a cache miss.
    """
    requested_ids = _ids_to_df(store, book_ids, "book_id")
    filter_requested = make_id_filter(requested_ids, "book_id")
    books = filter_requested(store.read("books"))
    book_comments = filter_requested(store.read("book_comments"))
    clouds = snapshots.get_served_tag_lists(
        cloud_cache.get_or_create_book_clouds(store, requested_ids, now), "book_id"
    )
    return (
        comments.with_sentiment_counts(
            catalogue.deduplicate_books(books).select(*BOOK_FIELDS), book_comments
        )
        .join(comments.build_comment_previews(book_comments), "book_id", "left")
        .withColumn("preview", or_empty("preview"))
        .join(clouds, "book_id")
    )


def get_upload_pages(store: Store, upload_ids: Ids, now: datetime) -> DataFrame:
    """Return one row per requested upload that exists, with its books and cloud if completed.

    Clouds are computed and cached on a cache miss.
    """
    requested_ids = _ids_to_df(store, upload_ids, "upload_id")
    records = make_id_filter(requested_ids, "upload_id")(store.read("uploads"))
    completed_uploads = uploads.completed(records)
    books = make_id_filter(uploads.explode_book_ids(completed_uploads), "book_id")(
        store.read("books")
    )
    sorted_books = collect_in_order(struct("book_id", "book_title"), "book_id")
    books_by_upload = (
        catalogue.join_upload_books(completed_uploads, books)
        .groupBy("upload_id")
        .agg(
            sorted_books["book_id"].alias("catalogued_ids"),
            sorted_books["book_title"].alias("titles"),
        )
    )
    upload_snapshots = cloud_cache.serve_upload_clouds(store, requested_ids, now)
    array_columns = {
        name: or_empty(name)
        for name in ("catalogued_ids", "titles", "tags", "tag_values")
    }
    fields = ("upload_id", "filename", "status", "total_records", "error_message")
    return (
        records.select(*fields, size_or_zero("book_ids").alias("listed_ids"))
        .join(books_by_upload, "upload_id", "left")
        .join(
            snapshots.get_served_tag_lists(upload_snapshots, "upload_id"),
            "upload_id",
            "left",
        )
        .withColumns(array_columns)
    )


def _ids_to_df(store: Store, ids: Ids, key: str) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(key)
    id_array = pa.array([ids] if isinstance(ids, str) else list(ids), pa.string())
    return store.spark.createDataFrame(pa.table({key: id_array}))
