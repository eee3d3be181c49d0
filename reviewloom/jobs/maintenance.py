"""Jobs that update or delete stored rows, rewriting only the affected files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reviewloom.functions.text import is_valid_text
from reviewloom.jobs.training import apply_models
from reviewloom.operators import catalogue, labelling, snapshots, uploads
from reviewloom.operators.dictionary import Dictionary
from reviewloom.operators.enrichment import enrich
from reviewloom.operators.joins import (
    broadcast_if_small,
    filter_by_ids,
    with_exists_flag,
)
from reviewloom.schemas import BOOK_CLOUD, TABLE_SCHEMAS, UNCLASSIFIED, UPLOAD_CLOUD
from reviewloom.session import run_concurrently, repartition_if_needed
from reviewloom.sources.folders import list_child_names
from reviewloom.sources.store import Store


def delete_uploads(store: Store, upload_ids: DataFrame) -> DataFrame:
    """Delete uploads, cascading to their staged input, books, those books' comments, and clouds.

    Books shared with other uploads are deleted too; use `delete_side_effects` to preview this.
    Upload records are deleted last, so a rerun after an interruption still finds the books to
    delete. Returns a deletion report for each distinct id.
    """
    records, books, comments = map(store.read, ("uploads", "books", "book_comments"))
    books_to_delete = broadcast_if_small(
        uploads.get_books_to_delete(records, upload_ids).select("book_id")
    )
    matched_uploads = records.join(upload_ids, "upload_id", "left_semi")
    scopes = snapshots.get_scopes(books_to_delete, BOOK_CLOUD).union(
        snapshots.get_scopes(matched_uploads, UPLOAD_CLOUD)
    )

    delete_keys_by_table = {
        "book_comments": books_to_delete,
        "books": books_to_delete,
        "cloud_snapshots": scopes,
        "staged_reviews": upload_ids,
    }
    run_concurrently(store.spark, store.delete, delete_keys_by_table)
    store.delete("uploads", upload_ids)
    return uploads.build_deletion_report(records, books, comments, upload_ids)


def purge_obsolete_files(store: Store) -> list[str]:
    """Vacuum the files superseded by deletes and rewrites, physically removing deleted rows.

    Only files written by this run are removed; those from other runs are returned for a retention
    policy to clean up. DataFrames previously read from the store may become invalid.
    """
    existing_tables = set(TABLE_SCHEMAS).intersection(
        list_child_names(store.spark, store.root)
    )
    return [
        file
        for table in sorted(existing_tables)
        for file in store.erase_superseded(table)
    ]


def compact_catalogue(store: Store) -> DataFrame:
    """Deduplicate the catalogue to one row per book; return those rows with duplicate counts."""
    books = store.read("books")
    deduplicated_books = store.replace("books", catalogue.deduplicate_books(books))
    return catalogue.with_duplicate_counts(deduplicated_books, books)


def relabel_comments(store: Store, parses: DataFrame) -> DataFrame:
    """Rebuild the labels of the parsed comments; return all comments with a `relabelled` flag."""
    store.rewrite(
        "book_comments",
        lambda comments: filter_by_ids(comments, "row_id", parses),
        lambda comments: labelling.relabel(comments, parses),
    )
    return with_exists_flag(
        store.read("book_comments"), parses.select("row_id"), "relabelled"
    )


def repair_failed_comments(store: Store, dictionary: Dictionary) -> DataFrame:
    """Retry enrichment where it failed; return all comments with a `repaired` flag."""

    def filter_failed(comments: DataFrame) -> DataFrame:
        return comments.filter(_needs_repair())

    def repair(comments: DataFrame) -> DataFrame:
        enriched = enrich(repartition_if_needed(filter_failed(comments)), dictionary)
        repaired = apply_models(store, enriched, dictionary)
        return comments.filter(~_needs_repair()).unionByName(repaired)

    failed_comments = filter_failed(store.read("book_comments"))
    store.rewrite("book_comments", filter_failed, repair)
    return with_exists_flag(
        store.read("book_comments"), failed_comments.select("row_id"), "repaired"
    )


def _needs_repair() -> Column:
    return col("sentiment").eqNullSafe(UNCLASSIFIED) & is_valid_text("content")
