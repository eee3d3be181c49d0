"""Tests that streaming results match batch results regardless of batching, order and restarts."""

import os
import random
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reviewloom.jobs import writing
from reviewloom.operators import clouds as batch_clouds
from reviewloom.operators import snapshots
from reviewloom.operators.catalogue import deduplicate_books
from reviewloom.sources.tables import stream_table
from reviewloom.sources.uploaded_files import spool_uploads
from reviewloom.streaming import clouds, reviews, runner, tasks
from tests.builders import (
    HEADER,
    NOW,
    Stopped,
    make_arrow_table,
    book,
    make_comment,
    hours_from_now,
    make_log_entry,
    make_request,
    make_review,
    make_upload_file,
    values,
)


@pytest.fixture
def run(spark, tmp_path, stop_before, monkeypatch):
    """Feed batches to a job, restarting it between batches and injecting a failure in batch two."""
    monkeypatch.setattr(runner, "FOLDERS_BEFORE_COMPACTION", 2)

    def run_batches(table_name, batches, make_job, fail_before_table):
        source_dir = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(table_name, rows), source_dir / f"{batch_id}.parquet"
            )
            job = make_job(stream_table(spark, str(tmp_path), table_name))
            if batch_id == 1:
                stop_before(fail_before_table)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    job.drain()
            job.drain()

    return run_batches


@pytest.fixture(scope="module")
def comment_batches():
    """Return batches with more tags than fit in a cloud; one needs its early count to rank top."""
    rng = random.Random(8)
    tags = [f"t{n:03}" for n in range(260)]
    rows = [
        make_comment(
            n, rng.choice("aab"), rng.sample(tags, 9), rng.choice(["正面", "负面", ""])
        )
        for n in range(400)
    ]
    early_rows = [
        make_comment(400, "a", ["late"], "负面"),
        make_comment(401, "c", None),
        make_comment(402, "d", ["x"]),
    ]
    return [
        rows[:300] + early_rows,
        rows[300:],
        [make_comment(403, "a", ["late"] * 30 + [None])],
    ]


def test_global_cloud_matches_batch_result(run, store, table, comment_batches):
    def make_job(stream):
        return clouds.global_cloud_job(store, stream, lambda: NOW)

    run("book_comments", comment_batches, make_job, "cloud_snapshots")
    expected_df = batch_clouds.build_global_tag_cloud(
        table("book_comments", *sum(comment_batches, []))
    )
    snapshots_df = store.read("cloud_snapshots")
    published_df = snapshots.explode_stored_tags(snapshots.fresh(snapshots_df, NOW))
    columns = ("name", "value", "total_count", "book_count")
    assert values(published_df, "position", *columns) == values(
        expected_df, "tag_rank", *columns
    )
    assert snapshots_df.count() == 3


def test_book_clouds_match_batch_result(run, store, table, comment_batches):
    def make_job(stream):
        return clouds.book_clouds_job(store, stream, lambda: NOW)

    run("book_comments", comment_batches, make_job, "cloud_snapshots")
    expected_df = batch_clouds.build_book_tag_clouds(
        table("book_comments", *sum(comment_batches, []))
    )
    snapshots_df = store.read("cloud_snapshots")
    published_df = snapshots.explode_stored_tags(
        snapshots.fresh(snapshots_df, NOW), "scope_id"
    )
    assert values(published_df, "scope_id", "position", "name", "value") == values(
        expected_df, "book_id", "tag_rank", "name", "value"
    )
    assert values(snapshots_df, "scope_id") == ["a", "a", "a", "b", "b", "d"]


def test_late_arriving_comment_updates_its_daily_cloud(run, store):
    old_timestamp = hours_from_now(-24 * 300)
    batches = [
        [
            make_comment(1, "b", ["x"], ingested_at=old_timestamp),
            make_comment(2, "b", ["x"]),
        ],
        [make_comment(3, "b", ["y", "y"], "负面", ingested_at=old_timestamp)],
    ]
    run(
        "book_comments",
        batches,
        lambda s: clouds.daily_clouds_job(store, s),
        "leading_daily_tags",
    )
    assert values(
        clouds.DAILY_CLOUD.read(store), "cloud_date", "tag_rank", "name", "value"
    ) == [
        (old_timestamp.date(), 1, "y", 100),
        (old_timestamp.date(), 2, "x", 1),
        (NOW.date(), 1, "x", 50),
    ]


def test_backlog_is_processed_in_micro_batches_and_old_files_are_included(
    spark, store, tmp_path
):
    source_dir = tmp_path / "book_comments.parquet"
    source_dir.mkdir()

    def write_source_file(row_id: int, mtime: float) -> None:
        path = source_dir / f"{row_id}.parquet"
        pq.write_table(
            make_arrow_table("book_comments", [make_comment(row_id, "b")]), path
        )
        os.utime(path, (mtime, mtime))

    stream = stream_table(spark, str(tmp_path), "book_comments", maxBytesPerTrigger="1")
    job = clouds.book_sentiment_job(store, stream)
    write_source_file(1, NOW.timestamp())
    write_source_file(2, NOW.timestamp())
    job.drain()
    write_source_file(3, hours_from_now(-24 * 365).timestamp())
    job.drain()
    assert values(store.read("book_sentiment"), "revision", "total") == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]


def test_book_sentiment(run, store, table):
    store.append("books", table("books", book(1, "a"), book(2, "a"), book(3, "quiet")))
    batches = [
        [make_comment(1, "a"), make_comment(2, "uncatalogued")],
        [make_comment(3, "a", [], "负面", ingested_at=hours_from_now(-9))],
        [make_comment(4, "a", [], "", ingested_at=hours_from_now(-1))],
    ]
    run(
        "book_comments",
        batches,
        lambda s: clouds.book_sentiment_job(store, s),
        "book_sentiment",
    )
    counts_df = clouds.read_book_sentiment(store)
    assert values(counts_df, *counts_df.columns) == [
        ("a", 3, 1, 1, NOW),
        ("quiet", 0, 0, 0, None),
    ]


def test_reviews_are_enriched_and_counted_exactly_once(run, store, dictionary):
    batches = [
        [make_review(3, "u", "b"), make_review(4, "empty", None)],
        [make_review(1, "u", "b", content="慢"), make_review(2, "u", "b", content="")],
        [make_review(5, "u", "b", content=None)],
    ]

    def make_job(stream):
        return reviews.enrichment_job(store, stream, dictionary, lambda: NOW)

    run("review_rows", batches, make_job, "upload_progress")
    progress_df = reviews.UPLOAD_PROGRESS.read(store)
    assert values(progress_df, *progress_df.columns) == [
        ("empty", 1, 0, 0, 0),
        ("u", 4, 3, 1, 1),
    ]
    assert values(store.read("book_comments"), "row_id", "seq") == [
        (1, 3),
        (2, 1),
        (3, 2),
    ]


def test_out_of_order_review_corrects_catalogue_entry(run, store, table):
    store.append("books", table("books", book(1, "stored", "原有")))
    batches = [
        [
            make_review(5, "u", "a", "五"),
            make_review(6, "u", "b", "六"),
            make_review(1, "u", "stored", "一"),
        ],
        [
            make_review(2, "u", "a", None),
            make_review(7, "u", "b", "七"),
            make_review(3, "u", None),
        ],
    ]
    run(
        "review_rows",
        batches,
        lambda stream: reviews.catalogue_job(store, stream),
        "books",
    )
    catalogue_df = deduplicate_books(store.read("books"))
    assert values(catalogue_df, "book_id", "book_title", "first_review_id") == [
        ("a", None, 2),
        ("b", "六", 6),
        ("stored", "原有", None),
    ]


def test_duplicate_requests_create_a_single_task(run, store):
    first, second = (
        make_request(n, "generate", writing_type="x", entries=["雨（夜）"])
        for n in (1, 2)
    )
    batches = [
        [first, first, make_request(3, "generate")],
        [second, first, make_request(4, "search")],
    ]
    run(
        "site_requests",
        batches,
        lambda s: tasks.admission_job(store, s),
        writing.DECISIONS_TABLE,
    )
    decisions = values(
        store.read(writing.DECISIONS_TABLE), "request_id", "reject_reason"
    )
    assert decisions == [(1, None), (2, None), (3, "no_writing_type")]
    assert (
        values(store.read(writing.LOG_TABLE), "tag_infos")
        == [[{"tag": "雨", "info": "夜"}]] * 2
    )


def test_late_status_update_does_not_overwrite_newer_status(run, store):
    completed_entry = make_log_entry(
        1, "a", "completed", hours_from_now(1), content="guide"
    )
    batches = [
        [completed_entry, make_log_entry(2, "b", "processing")],
        [
            make_log_entry(3, "a", "processing", hours_from_now(1)),
            make_log_entry(0, "b", "failed"),
        ],
        [make_log_entry(4, "a", "failed"), completed_entry],
    ]
    run(
        writing.LOG_TABLE,
        batches,
        lambda stream: tasks.task_states_job(store, stream),
        "task_states",
    )
    assert values(
        tasks.TASK_STATES.read(store), "task_id", "status", "content", "error"
    ) == [
        ("a", "completed", "guide", None),
        ("b", "failed", None, "未知错误"),
    ]


def test_inbox_job_skips_invalid_files_and_resumes_after_failure(
    store, table, dictionary, tmp_path, stop_before, settings
):
    settings({"spark.sql.streaming.fileSource.cleaner.numThreads": "0"})
    inbox = tmp_path / "inbox"
    archive = tmp_path / "archive"
    first_batch = [
        make_upload_file(1, HEADER + "1,甲,a,好\n"),
        make_upload_file(2, "wrong,header\n1,2\n"),
    ]
    spool_uploads(table("upload_files", *first_batch), str(inbox))
    job = reviews.build_inbox_job(
        store, str(inbox), dictionary, lambda: NOW, archive=str(archive)
    )
    job.drain()

    second_batch = [
        make_upload_file(3, HEADER + "1,乙,b,好\n", "_书 评*" * 30 + ".csv"),
        make_upload_file(4, b""),
    ]
    spool_uploads(table("upload_files", *second_batch), str(inbox))
    stop_before("uploads")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.drain()
    job.drain()

    statuses = values(store.read("uploads"), "file_id", "status")
    assert statuses == [
        (1, "completed"),
        (2, "failed"),
        (3, "completed"),
        (4, "failed"),
    ]
    assert values(store.read("book_comments"), "comment_id", "book_id") == [
        ("a", "1"),
        ("b", "19"),
    ]
    archived_file_ids = {path.name.split("_")[2] for path in archive.rglob("upload_*")}
    assert archived_file_ids >= {"1", "2"} and not any(inbox.glob("upload_*_[12]_*"))


def test_pending_files_get_book_ids_by_upload_time_not_arrival_order(
    store, table, dictionary, tmp_path
):
    inbox = str(tmp_path / "inbox")
    spool_uploads(
        table("upload_files", make_upload_file(1, HEADER + "1,乙,new,好\n")), inbox
    )
    spool_uploads(
        table(
            "upload_files",
            make_upload_file(2, HEADER + "1,甲,old,好\n", at=hours_from_now(-1)),
        ),
        inbox,
    )
    reviews.build_inbox_job(store, inbox, dictionary, lambda: NOW).drain()
    stored_rows = values(store.read("book_comments"), "comment_id", "book_id")
    assert stored_rows == [("new", "19"), ("old", "1")]


def test_incremental_cloud_is_exact_after_partial_writes_compaction_and_deletes(
    store, table, monkeypatch
):
    def append(*rows: dict) -> None:
        store.append("book_comments", table("book_comments", *rows))

    def refresh_and_read_cloud() -> list[tuple]:
        make_job = partial(clouds.global_cloud_job, store, clock=lambda: NOW)
        runner.follow(store, "book_comments", make_job)
        published_df = snapshots.fresh(store.read("cloud_snapshots"), NOW)
        return values(
            snapshots.explode_stored_tags(published_df),
            "name",
            "total_count",
            "book_count",
        )

    monkeypatch.setattr("reviewloom.sources.store.APPENDS_BEFORE_MERGE", 2)
    append(make_comment(1, "a", ["x", "only a"]), make_comment(2, "b", ["x"]))
    with patch("reviewloom.sources.folders.rename", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        append(make_comment(3, "b", ["y"]))
    append(make_comment(3, "b", ["y"]))
    append(make_comment(4, "c", ["y"]))
    assert refresh_and_read_cloud() == [("only a", 1, 1), ("x", 2, 2), ("y", 2, 2)]

    store.delete("book_comments", table("books", book(1, "a")).select("book_id"))
    append(make_comment(5, "c", ["y"]))
    assert refresh_and_read_cloud() == [("x", 1, 1), ("y", 3, 2)]


def test_global_cloud_keeps_one_rocksdb_state_row_per_book_and_label(store, table):
    rows = [make_comment(n, "b", ["x"]) for n in range(99)]
    store.append("book_comments", table("book_comments", *rows))
    job = clouds.global_cloud_job(store, store.stream("book_comments"), lambda: NOW)
    query = job.start(availableNow=True)
    query.awaitTermination()
    state_operators = query.recentProgress[0].stateOperators
    assert [op.numRowsTotal for op in state_operators] == [1, 1]
    assert all("rocksdbPutCount" in op.customMetrics for op in state_operators)
