"""Test named queries on a small synthetic dataset against hand-computed results."""

from hashlib import md5

import pyarrow.parquet as pq
import pytest

from reviewloom.plans.registry import QUERY_MODULES, collect_queries
from reviewloom.schemas import BOOK_CLOUD, UPLOAD_CLOUD
from reviewloom.sources.tables import table_path
from tests import builders
from tests.builders import (
    book,
    make_comment,
    hours_from_now,
    make_log_entry,
    make_request,
    make_review,
    make_snapshot,
    values,
)


def make_upload(
    upload_id: str, status: str, book_ids: list | None, age_hours: int
) -> dict:
    record = {"upload_id": upload_id, "filename": f"{upload_id}.csv", "status": status}
    return record | {
        "book_ids": book_ids,
        "upload_time": hours_from_now(-age_hours),
        "size_bytes": 1536,
    }


INPUT_TABLES = {
    "books": [
        book(1, "a", "山路", author="甲"),
        book(2, "a", "later copy", author="乙"),
        book(3, "b", "河流", author="甲"),
        book(4, "a9", "quiet"),
        book(5, None),
    ],
    "book_comments": [
        make_comment(1, "a", ["x", "x", "y"]),
        make_comment(2, "a", ["x", "y", "z", None], "负面", comment_id="c1"),
        make_comment(3, "b", ["y"]),
        make_comment(4, "orphan", ["z"]),
    ],
    "uploads": [
        make_upload("u1", "completed", ["a", "a", None], 3),
        make_upload("u2", "completed", ["b", "a", "listed"], 2),
        make_upload("u3", "queued", None, 1),
    ],
    "cloud_snapshots": [
        make_snapshot(1, BOOK_CLOUD, "a", ["x", "old", None]),
        make_snapshot(2, BOOK_CLOUD, "b", ["y"]),
        make_snapshot(3, UPLOAD_CLOUD, "u1", [None, "kept"]),
        make_snapshot(4, UPLOAD_CLOUD, "u2", ["expired"], expires=0),
    ],
    "site_requests": [
        make_request(1, "delete_upload", target="u1"),
        *[make_request(2, "upload_details", target="u1")] * 2,
        make_request(3, "upload_details", target="u2"),
        make_request(4, "upload_details", target="unknown"),
        make_request(5, "book_detail", target="a"),
        make_request(6, "book_detail", target=""),
        make_request(7, "book_detail", target="orphan"),
        make_request(8, "generation_result", target="t1"),
        make_request(9, "session_history", upload_ids=["u1", "u3", "u1", "unknown"]),
    ],
    "generation_log": [
        make_log_entry(1, "t1", "completed", hours_from_now(-1), content="guide"),
        make_log_entry(2, "t1", "processing", hours_from_now(-2)),
        make_log_entry(
            3, "t2", "processing", created_at=hours_from_now(-3), tags=["雨", None]
        ),
    ],
    "review_rows": [
        make_review(1, "n", "a", "another title", content="故事情节很好", rating="5"),
        make_review(
            2, "n", "b", "another title", content="故事情节，节奏 结局慢", rating="5"
        ),
        make_review(3, "n", "c", content="慢", rating="4.0"),
        make_review(4, "n", "a9", "quiet", content=None, rating="1"),
    ],
    "lexicon": builders.LEXICON,
    "stop_lines": builders.STOP_LINES,
    "prompt_templates": [
        {
            "writing_type": "commentary",
            "variant": "plain",
            "template": "{subject}:{tags}",
        }
    ],
}

# Maps each query name to the columns to compare and the expected rows, sorted.
EXPECTED_RESULTS = {
    # Weight = 4n + 3p + 3b, giving y = 24, x = 21 and z = 7.
    "author_tag_clouds": (
        "author tag_rank name value",
        [("甲", 1, "y", 100), ("甲", 2, "x", 1 + 99 * 14 / 17), ("甲", 3, "z", 1)],
    ),
    "recommended_tags": (
        "tag_rank name occurrences",
        [(1, "x", 3), (2, "y", 3), (3, "z", 1)],
    ),
    "sample_books": ("book_id comment_count", [("a", 2), ("a9", 0), ("b", 1)]),
    "book_cloud_drift": (
        "book_id cached_tags current_tags shared_tags drifted",
        [("a", 2, 3, 1, True), ("b", 1, 1, 1, False)],
    ),
    "store_audit": (
        "book_id catalogue_rows comment_rows repeated_comments upload_count state",
        [
            ("a", 2, 2, 1, 2, "ok"),
            ("a9", 1, 0, 0, 0, "unlisted"),
            ("b", 1, 1, 0, 1, "ok"),
            ("listed", 0, 0, 0, 1, "listed_only"),
            ("orphan", 0, 1, 0, 0, "orphan_comments"),
        ],
    ),
    "delete_side_effects": (
        "upload_id lost_books kept_books lost_comments kept_comments",
        [("u2", 1, 2, 2, 1)],
    ),
    "session_upload_history": (
        "position upload_id size_text upload_time",
        [
            (1, "u3", "1.50 KB", "2024-06-30 23:00:00"),
            (2, "u1", "1.50 KB", "2024-06-30 21:00:00"),
        ],
    ),
    "lookup_by_id": (
        "request_id title detail",
        [
            (2, "u1.csv", "completed"),
            (3, "u2.csv", "completed"),
            (5, "山路", "甲"),
            (8, "narrative", "guide"),
        ],
    ),
    "recent_generations": (
        "position task_id status tag_count",
        [(1, "t2", "processing", 2), (2, "t1", "completed", 1)],
    ),
    "upload_details": (
        "upload_id book_id listed_ids book_title",
        [("u1", "a", 3, "山路"), ("u2", "a", 3, "山路"), ("u2", "b", 3, "河流")],
    ),
    "book_comment_counts": (
        "entry_id comment_count",
        [(1, 2), (2, 2), (3, 1), (4, 0), (5, 0)],
    ),
    "book_tag_clouds_scaled": (
        "book_id name value",
        [
            ("a", "x", 60),
            ("a", "y", 36),
            ("a", "z", 12),
            ("b", "y", 36),
            ("orphan", "z", 36),
        ],
    ),
    "book_tag_prompts": (
        "book_id prompt",
        [("a", "关于x的评论:`x`, `y`, `z`"), ("b", "关于y的评论:`y`")],
    ),
    "sentiment_by_rating": (
        "stars reviews positive_share",
        [("5", 2, 0.5), ("other", 1, 0)],
    ),
    "reviews_to_tag_cloud": (
        "name value total_count book_count",
        [("故事情节", 100, 2, 2), ("节奏结局", 1, 1, 1)],
    ),
    "tag_cloud_after_deletes": ("tag_rank name value", [(1, "y", 50), (2, "z", 50)]),
    # The cached cloud for u2 has expired, so it is recomputed as 0.4n + 0.3p/n + 0.3b/3.
    "serve_upload_clouds": (
        "upload_id position name value cached",
        [
            ("u1", 1, "kept", 1, True),
            ("u2", 1, "y", 1.2 + 0.2 + 0.2, False),
            ("u2", 2, "x", 1.2 + 0.2 + 0.1, False),
            ("u2", 3, "z", 0.4 + 0.0 + 0.1, False),
        ],
    ),
    "serve_upload_pages": (
        "request_id found titles tags",
        [
            (2, True, ["山路"], ["kept"]),
            (3, True, ["山路", "河流"], [*"yxz"]),
            (4, False, None, None),
        ],
    ),
    "serve_book_pages": (
        "request_id outcome negative preview tags",
        [
            (5, "ok", 1, ["text 1", "text 2"], ["x", "old"]),
            (6, "no_id", None, None, None),
            (7, "not_found", None, None, None),
        ],
    ),
    "remap_book_ids": (
        "review_id book_id still_conflicts",
        [(1, "a9", True), (2, "b9", False), (3, "c", False), (4, "a9", False)],
    ),
}


def write_tables(output_dir, tables: dict) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            builders.make_arrow_table(table_name, rows),
            table_path(output_dir, table_name),
        )
    return str(output_dir)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, tmp_path, name):
    columns, expected_rows = EXPECTED_RESULTS[name]
    result_df = collect_queries(*QUERY_MODULES)[name](
        spark, write_tables(tmp_path, INPUT_TABLES)
    )
    approx_rows = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected_rows
    ]
    assert values(result_df, *columns.split()) == approx_rows


def test_recommended_tags_samples_five_books_with_lowest_hash(spark, tmp_path):
    book_ids = [*"abcdefghijkl"]
    tables = {
        "books": [
            book(n, book_id) for n, book_id in enumerate(book_ids + book_ids[:3])
        ],
        "book_comments": [
            make_comment(n, book_id, [book_id]) for n, book_id in enumerate(book_ids)
        ],
    }
    sampled_ids = sorted(
        book_ids, key=lambda book_id: md5(f"7:{book_id}".encode()).digest()
    )[:5]
    result_df = collect_queries(*QUERY_MODULES)["recommended_tags"](
        spark, write_tables(tmp_path, tables)
    )
    assert values(result_df, "name") == sorted(sampled_ids)
