"""Tests that batch ingestion matches sequential ingestion, including after an interruption."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import assert_true, col, isnull

from reviewloom.jobs import ingest, upload_queue
from reviewloom.operators import id_clashes
from reviewloom.operators.reviews import extract_distinct_books, from_review_rows
from reviewloom.plans import ingest as queries
from reviewloom.plans.streams import ingest_inbox_stream
from reviewloom.sources.uploaded_files import spool_and_list_files, spool_uploads
from tests import brute_force
from tests.builders import (
    HEADER,
    NOW,
    Stopped,
    book,
    hours_from_now,
    load,
    make_review,
    make_upload_file,
    values,
)

CLAIM_COLUMNS = (
    "upload_id",
    "book_id",
    "final_id",
    "new_book",
    "raw_rows",
    "valid_rows",
)

FILES = [
    make_upload_file(
        2,
        HEADER + "1,新书,a,故事很好\n19,另一本,b,节奏慢\n2,河流,c,\n,无号,d,好\n",
        at=hours_from_now(-3),
    ),
    make_upload_file(1, HEADER + "2,改名,e,好\n2,改名,e,好\n", at=hours_from_now(-2)),
    make_upload_file(3, "book_id,book_title\n5,夜航\n"),
    make_upload_file(4, HEADER + "6,书,f,好\n", "reviews.CSV"),
    make_upload_file(5, HEADER),
]


def _reference_ingest(files: list[dict], books: list[dict]) -> tuple[list, list]:
    catalog = brute_force.titles(books)
    outcomes = []
    comments = []
    for file in brute_force.read_in_upload_order(files):
        if failure := brute_force.failure(file):
            outcomes.append((file["file_id"], "failed", failure, 0, 0, 0, 0))
            continue
        id_map = brute_force.resolve_book_ids(file["records"], catalog)
        added = brute_force.add_books(file["records"], id_map, catalog)
        valid_rows = [
            (file["file_id"], seq, id_map[record["book_id"]], record["comment_id"])
            for seq, record in enumerate(file["records"], 1)
            if brute_force.is_valid(record)
        ]
        remapped_count = sum(old != new for old, new in id_map.items())
        counts = len(file["records"]), len(valid_rows), remapped_count, len(added)
        outcomes.append((file["file_id"], "completed", None, *counts))
        comments += valid_rows
    return sorted(outcomes), sorted(comments)


def _reference_claims(rows: list[dict], books: list[dict]) -> tuple[list, dict]:
    catalog, claims = brute_force.titles(books), []
    sorted_rows = sorted(rows, key=lambda row: (row["upload_id"], row["review_id"]))
    for upload_id, group in groupby(sorted_rows, lambda row: row["upload_id"]):
        records = list(group)
        id_map = brute_force.resolve_book_ids(records, catalog)
        added = brute_force.add_books(records, id_map, catalog)
        for book_id, final_id in id_map.items():
            valid_flags = [
                brute_force.is_valid(row)
                for row in records
                if row["book_id"] == book_id
            ]
            claims.append(
                (
                    upload_id,
                    book_id,
                    final_id,
                    final_id in added,
                    len(valid_flags),
                    sum(valid_flags),
                )
            )
    return sorted(claims), catalog


def test_ingest_review_files_matches_sequential_reference(spark, data_dir):
    outcomes, _ = _reference_ingest(
        load(data_dir, "upload_files"), load(data_dir, "books")
    )
    result = queries.ingest_review_files(spark, data_dir)
    assert values(result, *result.columns) == outcomes


def test_ingest_inbox_stream_matches_sequential_reference(spark, data_dir):
    _, comments = _reference_ingest(
        load(data_dir, "upload_files"), load(data_dir, "books")
    )
    result = ingest_inbox_stream(spark, data_dir)
    assert values(result, *result.columns) == comments


def test_ingest_uploads_in_order_matches_sequential_reference(spark, data_dir):
    claims, _ = _reference_claims(
        load(data_dir, "review_rows"), load(data_dir, "books")
    )
    assert (
        values(queries.ingest_uploads_in_order(spark, data_dir), *CLAIM_COLUMNS)
        == claims
    )


def test_register_uploads_matches_sequential_reference(spark, data_dir):
    catalog = brute_force.titles(load(data_dir, "books"))
    expected = []
    queue_position = sum(
        upload["status"] == "queued" for upload in load(data_dir, "uploads")
    )
    for file in brute_force.read_in_upload_order(load(data_dir, "upload_files")):
        if brute_force.failure(file, upload_queue.REQUIRED_QUEUE_COLUMNS):
            expected.append((file["file_id"], "rejected", None, None, None, None))
            continue
        queue_position += 1
        ids = sorted(
            set(brute_force.resolve_book_ids(file["records"], catalog).values())
        )
        sizes = len(file["body"]), len(file["records"])
        expected.append((file["file_id"], "queued", *sizes, ids, queue_position))
    result = queries.register_uploads(spark, data_dir)
    assert values(result, *result.columns) == sorted(expected)


def test_load_upload_queue_matches_sequential_reference(spark, data_dir):
    catalog_at_enqueue = brute_force.titles(load(data_dir, "books"))
    expected = []
    catalog = dict(catalog_at_enqueue)
    for file in brute_force.read_in_upload_order(load(data_dir, "upload_files")):
        records = file["records"]
        if not brute_force.failure(file):
            id_map = brute_force.resolve_book_ids(records, catalog_at_enqueue)
            added = brute_force.add_books(records, id_map, catalog)
            remapped_count = sum(old != new for old, new in id_map.items())
            counts = (
                len(records),
                sum(map(brute_force.is_valid, records)),
                remapped_count,
                len(added),
            )
            expected.append((file["file_id"], "completed", None, *counts))
        elif not brute_force.failure(file, upload_queue.REQUIRED_QUEUE_COLUMNS):
            expected.append((file["file_id"], "failed", "missing_columns", 0, 0, 0, 0))
    result = queries.load_upload_queue(spark, data_dir)
    assert values(result, *result.columns) == sorted(expected)


@pytest.fixture(scope="module")
def tangle():
    """Return reviews and books with many small ID collision groups and a hot key in all uploads."""
    rng = random.Random(11)
    prefixes = ["", *["hot"] * 150, *(f"{number}x" for number in range(400))]

    def random_book_id() -> str:
        return rng.choice(prefixes) + "9" * rng.randrange(5)

    titles = ["甲", "甲", "乙", "丙", None]
    books = [
        book(n, rng.choice([random_book_id(), None]), rng.choice(titles))
        for n in range(500)
    ]
    rows = [
        make_review(
            number, f"u{rng.randrange(12):02}", random_book_id(), rng.choice(titles)
        )
        for number in rng.sample(range(-5000, 5000), 9000)
    ]
    return rows + [make_review(5000, "u00", None)], books


def test_id_collision_resolution_matches_sequential_reference_and_is_idempotent(
    store, table, tangle
):
    rows, books = tangle
    claims, catalog = _reference_claims(rows, books)
    store.append("books", table("books", *books))
    for _ in range(2):
        resolved_df = ingest.ingest_backlog(
            store, from_review_rows(table("review_rows", *rows))
        )
        assert (
            values(resolved_df.filter("book_id IS NOT NULL"), *CLAIM_COLUMNS) == claims
        )
        added = values(
            store.read("books").filter("entry_id >= 500"), "book_id", "book_title"
        )
        assert added == sorted(catalog.items() - brute_force.titles(books).items())
        assert store.read("staged_reviews").count() == sum(
            map(brute_force.is_valid, rows)
        )


def test_id_suffixing_handles_long_collision_chains(table):
    books = [book(n, "7" + "9" * n, "别的书") for n in range(40)] + [
        book(99, "8", None)
    ]
    rows = [
        make_review(1, "u", "7"),
        make_review(2, "u", "799", "别的书"),
        make_review(3, "u", "8", None),
    ]
    claims = extract_distinct_books(from_review_rows(table("review_rows", *rows)))
    resolved_df = id_clashes.resolve_suffix_chains(claims, table("books", *books))
    assert values(resolved_df, "book_id", "final_id", "suffixes", "catalogued") == [
        ("7", "7" + "9" * 40, 40, False),
        ("799", "799", 0, True),
        ("8", "8", 0, True),
    ]


@pytest.mark.parametrize("stopped_at", ["book_comments", "uploads"])
def test_interrupted_ingest_completes_on_rerun(
    store, table, dictionary, tmp_path, stop_before, stopped_at
):
    inbox = str(tmp_path / "inbox")
    spool_uploads(table("upload_files", *FILES), inbox)
    store.append("books", table("books", book(1, "1", "旧书")))
    stop_before(stopped_at)
    with pytest.raises(Stopped):
        ingest.ingest_files(store, inbox, dictionary, NOW)
    assert store.read("uploads").isEmpty()

    records = ingest.ingest_files(store, inbox, dictionary, NOW)
    assert values(
        records, "file_id", "status", "failure", *ingest.UPLOAD_COUNTS, "book_ids"
    ) == [
        (1, "completed", None, 2, 2, 1, 1, ["29"]),
        (2, "completed", None, 4, 2, 1, 2, ["19", "2"]),
        (3, "failed", "missing_columns", 0, 0, 0, 0, []),
        (4, "failed", "not_csv", 0, 0, 0, 0, []),
        (5, "completed", None, 0, 0, 0, 0, []),
    ]
    assert values(store.read("books"), "book_id", "book_title") == [
        ("1", "旧书"),
        ("19", "新书"),
        ("2", "河流"),
        ("29", "改名"),
    ]
    assert values(
        store.read("book_comments"), "row_id", "book_id", "comment_id", "sentiment"
    ) == [
        (1, "19", "a", "正面"),
        (2, "19", "b", "负面"),
        (3, "29", "e", "正面"),
        (4, "29", "e", "正面"),
    ]


def test_already_ingested_file_is_skipped(store, dictionary, tmp_path):
    path = tmp_path / "reviews.csv"
    path.write_bytes(FILES[0]["body"])
    ingest.ingest_files(store, str(path), dictionary, NOW)
    records = ingest.ingest_files(store, str(path), dictionary, hours_from_now(1))
    assert values(records, "filename", "last_updated") == [("reviews.csv", NOW)]
    assert [
        store.read(name).count() for name in ("books", "book_comments", "uploads")
    ] == [3, 2, 1]


def test_queued_uploads_are_registered_once_and_loaded_later(store, table, dictionary):
    store.append("books", table("books", book(1, "1", "旧书")))
    store.append(
        "uploads", table("uploads", {"upload_id": "other", "status": "queued"})
    )
    listing = spool_and_list_files(table("upload_files", *FILES))
    for _ in range(2):
        outcome = upload_queue.register_uploads(store, listing, NOW)
        assert values(outcome, "file_id", "status", "queue_position", "failure") == [
            (1, "queued", 3, None),
            (2, "queued", 2, None),
            (3, "queued", 4, None),
            (4, "rejected", None, "not_csv"),
            (5, "queued", 5, None),
        ]
        assert store.read("staged_reviews").count() == 7

    loaded_df = upload_queue.process_upload_queue(store, dictionary, NOW)
    assert values(
        loaded_df, "file_id", "status", *ingest.UPLOAD_COUNTS, "error_message"
    ) == [
        (1, "completed", 2, 2, 0, 0, None),
        (2, "completed", 4, 2, 1, 2, None),
        (3, "failed", 0, 0, 0, 0, "missing required columns: comment_id, content"),
        (5, "completed", 0, 0, 0, 0, None),
    ]
    assert values(store.read("book_comments"), "book_id") == ["19", "19", "2", "2"]
    assert values(store.read("uploads").filter("status = 'queued'"), "upload_id") == [
        "other"
    ]


def test_retry_enriches_only_missing_reviews(store, table, dictionary):
    rows = [
        make_review(1, "u", "b"),
        make_review(2, "u", "b"),
        make_review(3, "u", "b", content=None),
    ]
    first_run = ingest.enrich_reviews(
        store, from_review_rows(table("review_rows", *rows)), dictionary, NOW
    )
    retry_df = from_review_rows(
        table("review_rows", *rows, make_review(4, "u", "b", content=""))
    )
    second_run = ingest.enrich_reviews(store, retry_df, dictionary, NOW)
    assert [
        (run.valid_count, run.processed_count) for run in (first_run, second_run)
    ] == [(2, 2), (3, 1)]
    stored = values(store.read("book_comments"), "row_id", "seq", "sentiment")
    assert stored == [(1, 1, "正面"), (2, 2, "正面"), (3, 4, "")]


def test_append_books_from_reviews_is_idempotent(store, table):
    store.append("books", table("books", book(5, "7"), book(6, None)))
    rows = [
        make_review(2, "u", "007", "后"),
        make_review(1, "v", "007", None),
        make_review(3, "u", "7"),
    ]
    reviews = from_review_rows(table("review_rows", *rows))
    added = ingest.append_books_from_reviews(store, reviews).filter("entry_id > 6")
    assert values(added, "book_id", "book_title", "upload_id") == [("007", None, "v")]
    assert ingest.append_books_from_reviews(store, reviews).isEmpty()


def test_merge_upload_records_is_idempotent(store, table):
    queued = {"upload_id": "u", "filename": "a.csv", "status": "queued"}
    store.append(
        "uploads", table("uploads", queued, {"upload_id": "w", "book_ids": ["2", None]})
    )
    reviews = from_review_rows(
        table("review_rows", make_review(1, "u", "b"), make_review(2, "v", None))
    )
    columns = (
        "upload_id",
        "filename",
        "status",
        "processed_records",
        "book_ids",
        "last_updated",
    )
    for now in (NOW, hours_from_now(1)):
        assert values(ingest.merge_upload_records(store, reviews, now), *columns) == [
            ("u", "a.csv", "completed", 1, ["b"], NOW),
            ("v", None, "completed", 0, [], NOW),
            ("w", None, None, None, ["2", None], None),
        ]


def test_pending_uploads_resume_in_order_and_failures_are_isolated(
    store, table, dictionary, stop_before, monkeypatch
):
    statuses = {
        "a": "queued",
        "bad": "queued",
        "done": "failed",
        "lost": "queued",
        "z": "processing",
    }
    records = [
        {"upload_id": key, "status": s, "queue_position": 7}
        for key, s in statuses.items()
    ]
    store.append("uploads", table("uploads", *records))
    store.append("books", table("books", book(1, "1", "旧书")))
    rows = [
        make_review(1, "a", "2", "后"),
        make_review(2, "a", "1"),
        make_review(3, "z", "2", "先"),
    ]
    rows += [
        make_review(4, "bad", "1", "旧书", content="fault"),
        make_review(5, "done", "3"),
    ]
    args = store, from_review_rows(table("review_rows", *rows)), dictionary, NOW
    fail_on_bad_row = assert_true(
        col("content") != "fault", "made up for the test"
    ).isNull()
    monkeypatch.setattr(
        ingest,
        "apply_models",
        lambda store, comments, _: comments.filter(fail_on_bad_row),
    )

    stop_before("book_comments")
    with pytest.raises(Stopped):
        upload_queue.resume_pending_uploads(*args)
    assert values(store.read("uploads"), "status") == ["failed"] + ["processing"] * 4

    outcomes = upload_queue.resume_pending_uploads(*args)
    assert values(outcomes, "upload_id", "status", "failure", "processed_records") == [
        ("a", "completed", None, 2),
        ("bad", "failed", "error", 0),
        ("lost", "failed", "no_input", 0),
        ("z", "completed", None, 1),
    ]
    assert values(store.read("books"), "book_id", "book_title") == [
        ("1", "旧书"),
        ("19", "书"),
        ("2", "先"),
    ]
    assert values(store.read("book_comments"), "book_id") == ["19", "2", "2"]
    assert values(store.read("uploads").filter("queue_position = 7"), "upload_id") == [
        "done"
    ]
    assert store.read("staged_reviews").isEmpty()


def test_backlog_is_queued_for_loading(store, table, dictionary):
    ingest.ingest_backlog(
        store, from_review_rows(table("review_rows", make_review(1, "u", "b")))
    )
    loaded_df = upload_queue.process_upload_queue(store, dictionary, NOW)
    assert values(loaded_df, "status", *ingest.UPLOAD_COUNTS) == [
        ("completed", 1, 1, 0, 1)
    ]
    assert (
        store.read("book_comments").count() == 1
        and store.read("staged_reviews").isEmpty()
    )


def test_outage_leaves_uploads_pending_and_preserves_staged_input(
    store, table, dictionary, stop_before, monkeypatch
):
    reviews_df = table(
        "review_rows", make_review(1, "u", "b"), make_review(2, "v", "b")
    )
    ingest.ingest_backlog(store, from_review_rows(reviews_df))
    fail_on_every_row = assert_true(isnull("content"), "made up for the test").isNull()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made up for the test"
    ):
        patch.setattr(
            ingest,
            "apply_models",
            lambda store, comments, _: comments.filter(fail_on_every_row),
        )
        upload_queue.process_upload_queue(store, dictionary, NOW, max_faults=1)
    assert values(store.read("uploads"), "status") == ["processing"] * 2

    stop_before("staged_reviews")
    with pytest.raises(Stopped):
        upload_queue.process_upload_queue(store, dictionary, NOW)
    assert upload_queue.process_upload_queue(store, dictionary, NOW).isEmpty()
    assert (
        values(store.read("uploads"), "status", "processed_records")
        == [("completed", 1)] * 2
    )
    assert (
        store.read("book_comments").count() == 2
        and store.read("staged_reviews").isEmpty()
    )
