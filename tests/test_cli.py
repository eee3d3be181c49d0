"""Tests for the command-line interface."""

import pytest

from reviewloom import cli
from reviewloom.sources.store import Store
from reviewloom.streaming.clouds import BOOK_SENTIMENT
from tests.builders import HEADER, LEXICON, make_comment, hours_from_now, values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_ingest_cache_cloud_and_delete_upload_end_to_end(spark, table, tmp_path):
    tables_dir = tmp_path / "tables"
    upload_path = tmp_path / "reviews.csv"
    table("lexicon", *LEXICON).write.parquet(str(tables_dir / "lexicon.parquet"))
    upload_path.write_bytes(f"{HEADER}1,山路,c,故事情节很好\n".encode("gb18030"))
    store = Store(spark, str(tmp_path / "store"))
    common_args = [
        "--store",
        store.root,
        "--tables",
        str(tables_dir),
        "--now",
        "2024-07-01",
    ]

    cli.main(["ingest", str(upload_path), *common_args])
    cli.main(["global-cloud", *common_args])
    cached = values(store.read("cloud_snapshots"), "tags.name", "expired_at")
    assert cached == [(["情节", "故事", "故事情节"], hours_from_now(24))]

    cli.main(
        ["delete-uploads", *values(store.read("uploads"), "upload_id"), *common_args]
    )
    assert all(
        store.read(name).isEmpty() for name in ("uploads", "books", "book_comments")
    )


def test_follow_counts_seed_rows_and_later_appends(spark, table, tmp_path):
    store = Store(spark, str(tmp_path / "store"), str(tmp_path))
    table("book_comments", make_comment(1, "b")).write.parquet(
        str(tmp_path / "book_comments.parquet")
    )
    follow_args = [
        "follow",
        "book-sentiment",
        "--store",
        store.root,
        "--tables",
        store.seed,
    ]

    cli.main(follow_args)
    store.replace("book_comments", store.read("book_comments"))
    store.append(
        "book_comments", table("book_comments", make_comment(2, "b", [], "负面"))
    )
    cli.main(follow_args)
    assert values(BOOK_SENTIMENT.read(store), "total", "positive", "negative") == [
        (2, 1, 1)
    ]


def test_named_query_writes_output(spark, data_dir, tmp_path):
    cli.main(
        [
            "query",
            "keyword_cloud",
            "--tables",
            data_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100


def test_missing_lexicon_exits_with_error(tmp_path):
    with pytest.raises(SystemExit, match="lexicon"):
        cli.main(["ingest", str(tmp_path), "--store", str(tmp_path / "store")])
