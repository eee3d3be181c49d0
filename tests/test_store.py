"""Tests for the store and the maintenance jobs that rewrite its tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, input_file_name, raise_error, when

from reviewloom.jobs import maintenance
from reviewloom.schemas import BOOK_CLOUD, GLOBAL_CLOUD, UPLOAD_CLOUD
from reviewloom.session import get_checkpoint_dir
from reviewloom.sources import documents
from reviewloom.sources.store import Store
from tests.builders import (
    Stopped,
    book,
    make_comment,
    collect_dicts,
    hours_from_now,
    make_snapshot,
    values,
)


def test_writes_do_not_modify_seed_data(spark, table, tmp_path):
    seed_dir = tmp_path / "seed"
    table("books", book(1, "a"), book(2, "b")).write.parquet(
        str(seed_dir / "books.parquet")
    )
    seed_files = set(seed_dir.rglob("*"))
    store = Store(spark, str(tmp_path / "store"), str(seed_dir))

    store.append("books", table("books", book(3, "c")))
    before_df = store.read("books")
    store.replace("books", before_df.filter("book_id <> 'a'"))
    store.append("books", table("books", book(4, "d")))

    assert values(store.read("books"), "book_id") == ["b", "c", "d"]
    assert values(before_df, "book_id") == ["a", "b", "c"]
    assert set(seed_dir.rglob("*")) == seed_files


def test_missing_seed_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.scratch(spark, str(tmp_path / "mistyped"))


def test_failed_write_leaves_table_unchanged(spark, store, table):
    store.append("books", table("books", book(1, "a")))
    entry_id = when(col("id") == 99, raise_error("made-up failure")).otherwise(
        col("id")
    )
    with pytest.raises(PySparkException):
        store.replace("books", spark.range(100).withColumn("entry_id", entry_id))
    assert values(store.read("books"), "book_id") == ["a"]
    store.append("books", table("books", book(2, "b")))
    assert values(store.read("books"), "book_id") == ["a", "b"]


def test_append_is_idempotent_per_batch_name(store, table):
    store.append("books", table("books", book(1, "a")), batch="load-1")
    retry_df = store.append("books", table("books", book(2, "b")), batch="load-1")
    assert (
        values(retry_df, "book_id") == values(store.read("books"), "book_id") == ["a"]
    )


def test_new_ids_are_unique_and_greater_than_existing_ids(spark, store, table):
    store.append("books", table("books", book(10**12, "a")))
    df = spark.range(0, 5000, numPartitions=7)
    appended_df = store.append(
        "books", df.withColumn("entry_id", store.new_id("books", "entry_id"))
    )
    ids = values(appended_df, "entry_id")
    assert len(set(ids)) == 5000 and ids[0] > 10**12


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_json_export_and_json_store_round_trip(spark, table, tmp_path):
    comments_df = table(
        "book_comments",
        make_comment(1, "007", ["a", None, "a", ""], content=' "q"\\\r\n\x00𠮷 '),
        make_comment(2, "", [], "", content="", ingested_at=hours_from_now(1e-9)),
        make_comment(3, "1e3", None, content="null"),
    )
    documents.write_json_lines(comments_df, str(tmp_path / "export"))
    store = Store(
        spark,
        str(tmp_path / "json"),
        file_format="json",
        options=documents.JSON_OPTIONS,
    )
    store.append("book_comments", comments_df)
    exported_df = documents.read_json_lines(
        spark, str(tmp_path / "export"), "book_comments"
    )
    for actual_df in (exported_df, store.read("book_comments")):
        assert collect_dicts(actual_df.orderBy("row_id")) == collect_dicts(comments_df)


@pytest.mark.parametrize("stopped_at", ["books", "uploads"])
def test_interrupted_delete_completes_on_retry(store, table, stop_before, stopped_at):
    upload_to_delete = {"upload_id": "u1", "book_ids": ["a", "a", None, "shared"]}
    scopes = [
        (BOOK_CLOUD, "a"),
        (BOOK_CLOUD, "u1"),
        (UPLOAD_CLOUD, "u1"),
        (GLOBAL_CLOUD, ""),
    ]
    rows_by_table = {
        "uploads": [upload_to_delete, {"upload_id": "u2", "book_ids": ["shared", "b"]}],
        "books": [
            book(1, "a"),
            book(2, "shared"),
            book(3, "b"),
            book(4, None),
            book(5, "a"),
        ],
        "book_comments": [
            make_comment(1, "a"),
            make_comment(2, "shared"),
            make_comment(3, "b"),
        ],
        "cloud_snapshots": [
            make_snapshot(n, *scope, []) for n, scope in enumerate(scopes)
        ],
    }
    for name, rows in rows_by_table.items():
        store.append(name, table(name, *rows))
    upload_ids_df = table("uploads", upload_to_delete, {"upload_id": "unknown"}).select(
        "upload_id"
    )

    stop_before(stopped_at)
    with pytest.raises(Stopped):
        maintenance.delete_uploads(store, upload_ids_df)
    report_df = maintenance.delete_uploads(store, upload_ids_df)

    outcomes = values(report_df, "upload_id", "found", "deleted_books")
    assert outcomes == [("u1", True, 4), ("unknown", False, 0)]
    assert values(store.read("uploads"), "upload_id") == ["u2"]
    assert values(store.read("books"), "entry_id") == [3, 4]
    assert values(store.read("book_comments"), "row_id") == [3]
    assert values(store.read("cloud_snapshots"), "snapshot_id") == [1, 3]


def test_compact_catalogue_is_idempotent(store, table):
    rows = [book(2, "a", "甲"), book(1, "a", None), book(3, "a", "甲"), book(4, None)]
    store.append("books", table("books", *rows))
    columns = ("entry_id", "dropped_rows", "other_titles")
    assert values(maintenance.compact_catalogue(store), *columns) == [(1, 2, 1)]
    assert values(maintenance.compact_catalogue(store), *columns) == [(1, 0, 0)]


def test_repair_backfills_failed_comments_and_is_idempotent(store, table, dictionary):
    unchanged_rows = [
        make_comment(2, "b", ["x"], "负面", content="好"),
        make_comment(3, "b", None, "", content=""),
    ]
    failed_row = make_comment(1, "b", None, "", content="故事情节很好")
    store.append("book_comments", table("book_comments", failed_row, *unchanged_rows))

    merged_df = maintenance.repair_failed_comments(store, dictionary)
    assert values(
        merged_df.filter("repaired"), "row_id", "summary", "labels", "sentiment"
    ) == [(1, "故事情节很好", ["情节", "故事", "故事情节"], "正面")]
    unchanged_df = store.read("book_comments").filter("row_id > 1").orderBy("row_id")
    assert collect_dicts(unchanged_df) == collect_dicts(
        table("book_comments", *unchanged_rows)
    )

    paths_before = set(Path(store.root, "book_comments").iterdir())
    assert (
        maintenance.repair_failed_comments(store, dictionary)
        .filter("repaired")
        .isEmpty()
    )
    assert set(Path(store.root, "book_comments").iterdir()) == paths_before


def test_relabel_updates_only_labels_of_parsed_comments(store, table):
    rows = [
        make_comment(1, "b", ["旧的"], keywords=["关键"]),
        make_comment(2, "b", None),
    ]
    store.append("book_comments", table("book_comments", *rows))
    parse = {"words": ["故事", "情节"], "pos": ["NN", "NN"]}
    parses_df = table("comment_parses", parse | {"row_id": 1}, parse | {"row_id": 9})
    expected_df = table(
        "book_comments", rows[0] | {"labels": ["关键", "故事情节"]}, rows[1]
    )
    for _ in range(2):
        maintenance.relabel_comments(store, parses_df)
        assert collect_dicts(
            store.read("book_comments").orderBy("row_id")
        ) == collect_dicts(expected_df)


@pytest.fixture
def filled(store, table):
    """Return a store with comments for books a and b in two files and a staged upload of book a."""
    comments_df = table("book_comments", make_comment(1, "a"), make_comment(2, "b"))
    store.append("book_comments", comments_df.repartitionByRange(2, "book_id"))
    store.append("uploads", table("uploads", {"upload_id": "u", "book_ids": ["a"]}))
    store.append(
        "staged_reviews",
        table("staged_reviews", {"upload_id": "u"}, {"upload_id": "v"}),
    )
    return store


def test_delete_rewrites_only_affected_files_and_purge_removes_obsolete_files(
    filled, tmp_path
):
    original_files = dict(
        values(filled.read("book_comments"), "book_id", input_file_name())
    )
    maintenance.delete_uploads(filled, filled.read("uploads").select("upload_id"))
    live_files = filled.read("book_comments").inputFiles()
    assert original_files["b"] in live_files and original_files["a"] not in live_files
    assert values(filled.read_all_files("book_comments"), "book_id") == ["a", "b"]

    assert (
        maintenance.purge_obsolete_files(filled)
        == maintenance.purge_obsolete_files(filled)
        == []
    )
    copied_store = Store(
        filled.spark, str(shutil.copytree(filled.root, tmp_path / "a copy+"))
    )
    for read in (copied_store.read, copied_store.read_all_files):
        assert values(read("book_comments"), "book_id") == ["b"]
        assert (
            values(read("staged_reviews"), "upload_id") == ["v"]
            and read("uploads").isEmpty()
        )


def test_purge_reports_but_does_not_delete_files_from_other_runs(filled, tmp_path):
    other_store = Store(
        filled.spark, str(shutil.copytree(filled.root, tmp_path / "other run+"))
    )
    maintenance.delete_uploads(
        other_store, other_store.read("uploads").select("upload_id")
    )
    skipped_files = maintenance.purge_obsolete_files(other_store)
    assert skipped_files and all(
        Path(file.removeprefix("file:")).exists() for file in skipped_files
    )
    assert values(other_store.read("book_comments"), "book_id") == ["b"]


def test_appends_are_compacted_without_incrementing_edition(store, table, monkeypatch):
    monkeypatch.setattr("reviewloom.sources.store.APPENDS_BEFORE_MERGE", 4)
    for batch_id in [*range(10), 1]:
        store.append(
            "books", table("books", book(batch_id, "a")), batch=f"load-{batch_id}"
        )
    assert values(store.read("books"), "entry_id") == [*range(10)]
    assert (len(store.live_paths("books")), store.edition("books")) == (2 + 2, 0)
