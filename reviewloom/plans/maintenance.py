"""Store maintenance queries: deletion, compaction, auditing and export."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reviewloom.jobs import maintenance, writing
from reviewloom.operators import catalogue, uploads
from reviewloom.operators.requests import get_target_ids
from reviewloom.schemas import BOOK_FIELDS
from reviewloom.session import new_temp_path
from reviewloom.sources import documents
from reviewloom.sources.store import Store
from reviewloom.sources.tables import read_table, read_tables

_STORED_TABLES = (
    "uploads",
    "books",
    "book_comments",
    "cloud_snapshots",
    "generation_log",
)


def _get_upload_ids_to_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_target_ids(
        read_table(spark, data_dir, "site_requests"), "delete_upload", "upload_id"
    )


def delete_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested uploads and return counts of the deleted books and comments."""
    store = Store.scratch(spark, data_dir)
    return maintenance.delete_uploads(store, _get_upload_ids_to_delete(spark, data_dir))


def purge_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-delete the requested rows and count the copies of each row remaining on disk."""
    store = Store.scratch(spark)
    requests = read_table(spark, data_dir, "site_requests")
    for table in _STORED_TABLES:
        store.append(table, read_table(spark, data_dir, table))
    maintenance.delete_uploads(store, _get_upload_ids_to_delete(spark, data_dir))
    writing.delete_tasks(
        store, get_target_ids(requests, "delete_generation", "task_id")
    )
    maintenance.purge_obsolete_files(store)

    def read_keys_on_disk(table: str) -> DataFrame:
        df = store.read_all_files(table)
        return df.select(lit(table), df[0].cast("string")).toDF("table_name", "row_key")

    keys = reduce(DataFrame.union, map(read_keys_on_disk, _STORED_TABLES))
    return keys.groupBy(*keys.columns).agg(count("*").alias("copies"))


def delete_side_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the books and comments that other uploads would lose to the requested deletions."""
    tables = read_tables(spark, data_dir, "uploads", "book_comments")
    return uploads.delete_side_effects(
        *tables, _get_upload_ids_to_delete(spark, data_dir)
    )


def compact_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue, keeping each book's first row; count dropped rows and titles."""
    return maintenance.compact_catalogue(Store.scratch(spark, data_dir)).select(
        "book_id", "entry_id", *BOOK_FIELDS[1:], "dropped_rows", "other_titles"
    )


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each book ID across the catalogue, comments and upload records."""
    return catalogue.reconcile_books(
        *read_tables(spark, data_dir, "books", "book_comments", "uploads")
    )


def comments_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the comments as JSON Lines and read the export back."""
    export_dir = new_temp_path(spark, "comments-export")
    documents.write_json_lines(read_table(spark, data_dir, "book_comments"), export_dir)
    return documents.read_json_lines(spark, export_dir, "book_comments").drop(
        "upload_id", "seq"
    )
