"""Tests for tag clouds and the snapshot cache."""

import random
from fractions import Fraction

import pytest
from pytest import approx

from reviewloom.jobs import cloud_cache
from reviewloom.operators import clouds, snapshots
from reviewloom.operators.upload_clouds import build_upload_tag_clouds
from reviewloom.schemas import BOOK_CLOUD, GLOBAL_CLOUD, UPLOAD_CLOUD
from reviewloom.session import materialize
from tests.builders import (
    NOW,
    book,
    make_comment,
    hours_from_now,
    make_snapshot,
    values,
)


@pytest.fixture(scope="module")
def comments(table):
    return table(
        "book_comments",
        make_comment(1, "b1", ["plot", "style"]),
        make_comment(2, "b1", ["plot", None], "负面"),
        make_comment(3, "b2", ["plot", "ending"]),
        make_comment(4, "b2", ["style"]),
        make_comment(5, "b2", None, ""),
        make_comment(6, "b1", ["pace"], "负面"),
    )


@pytest.fixture
def stocked(store, table, comments):
    upload = {"upload_id": "u1", "status": "completed", "book_ids": ["b1", "b2", "b3"]}
    store.append("book_comments", comments)
    store.append("books", table("books", book(1, "b1"), book(2, "b2"), book(3, "b3")))
    store.append(
        "uploads", table("uploads", upload, {"upload_id": "u2", "status": "failed"})
    )
    return store


def _values_by_name(cloud_df) -> dict:
    return dict(values(cloud_df, "name", "value"))


def test_corpus_clouds_weight_and_scale_tags(comments):
    expected_global = {"plot": 100, "style": 76.705882, "ending": 18.470588, "pace": 1}
    expected_sentiment = {"plot": 100, "style": 70.3, "ending": 20.8, "pace": 1}
    expected_keyword = {"plot": 60, "style": 36, "ending": 12, "pace": 12}
    assert _values_by_name(clouds.build_global_tag_cloud(comments)) == approx(
        expected_global
    )
    assert _values_by_name(clouds.build_sentiment_tag_cloud(comments)) == approx(
        expected_sentiment
    )
    assert _values_by_name(clouds.keyword_cloud(comments)) == approx(expected_keyword)


@pytest.mark.parametrize(
    ("size", "expected"), [(2, {"plot": 100, "style": 1}), (1, {"plot": 50})]
)
def test_scaling_is_applied_after_top_n_limit(comments, size, expected):
    config = clouds.GLOBAL_CLOUD_CONFIG._replace(size=size)
    assert _values_by_name(clouds.build_global_tag_cloud(comments, config)) == expected


def test_empty_store_caches_empty_global_cloud(store):
    snapshot_df = cloud_cache.cache_global_cloud(store, NOW)
    assert values(snapshot_df, "tags", "tag_count", "expired_at") == [
        ([], 0, hours_from_now(24))
    ]


@pytest.mark.parametrize("wide_book_labels", [5, 40, 10_000])
def test_upload_clouds_are_exact_regardless_of_pruning_threshold(
    table, wide_book_labels
):
    rng = random.Random(2)
    books = [f"b{n}" for n in range(25)]
    tags = [f"t{n}" for n in range(300)]
    popularity = [1 / (n + 1) ** 1.5 for n in range(25)]

    def sample_labels(book_id: str) -> list[str]:
        offset = books.index(book_id) * 3
        return rng.choices(
            tags[offset:] + tags[:offset], [1 / (n + 1) for n in range(300)], k=4
        )

    rows = [
        make_comment(
            row_id, book_id, sample_labels(book_id), rng.choice(["正面", "负面", ""])
        )
        for row_id, book_id in enumerate(rng.choices(books, popularity, k=2500))
    ]
    book_id_lists = [
        rng.choices([*books, None, "x"], [*popularity, 0.1, 0.1], k=n % 9)
        for n in range(80)
    ]
    book_id_lists += [None, books]
    uploads = [
        {"upload_id": f"u{n}", "book_ids": ids} for n, ids in enumerate(book_id_lists)
    ]

    expected = []
    for upload in uploads:
        book_ids, rows_by_label = upload["book_ids"] or [], {}
        for row in (row for row in rows if row["book_id"] in book_ids):
            for label in row["labels"]:
                rows_by_label.setdefault(label, []).append(row)
        scores = {
            label: 4 * len(label_rows)
            + Fraction(
                3 * sum(row["sentiment"] == "正面" for row in label_rows),
                len(label_rows),
            )
            + Fraction(3 * len({row["book_id"] for row in label_rows}), len(book_ids))
            for label, label_rows in rows_by_label.items()
        }
        for rank, label in enumerate(
            sorted(scores, key=lambda name: (-scores[name], name))[:5], 1
        ):
            expected.append(
                (upload["upload_id"], rank, label, approx(float(scores[label] / 10)))
            )

    counts = materialize(clouds.count_tags_by_book(table("book_comments", *rows)))
    result = build_upload_tag_clouds(
        table("uploads", *uploads), counts, 5, wide_book_labels
    )
    assert values(result, "upload_id", "tag_rank", "name", "value") == sorted(expected)


def test_refresh_recomputes_only_stale_scopes_and_is_idempotent(stocked, table):
    snapshot_rows = [
        make_snapshot(1, BOOK_CLOUD, "b1", None),
        make_snapshot(2, BOOK_CLOUD, "b2", ["old"], expires=0),
        make_snapshot(3, BOOK_CLOUD, "gone", ["old"]),
    ]
    stocked.append("cloud_snapshots", table("cloud_snapshots", *snapshot_rows))
    first_refresh = cloud_cache.refresh_cloud_cache(stocked, NOW)
    assert values(
        first_refresh, "kind", "scope_id", "cached", "tag_count", "expired_at"
    ) == [
        (BOOK_CLOUD, "b1", True, None, hours_from_now(1)),
        (BOOK_CLOUD, "b2", False, 3, hours_from_now(168)),
        (BOOK_CLOUD, "b3", False, 0, hours_from_now(168)),
        (UPLOAD_CLOUD, "u1", False, 4, hours_from_now(24)),
        (GLOBAL_CLOUD, "", False, 4, hours_from_now(24)),
    ]
    upload_tags = snapshots.explode_stored_tags(
        snapshots.filter_by_kind(first_refresh, UPLOAD_CLOUD)
    )
    assert _values_by_name(upload_tags) == approx(
        {"plot": 1.6, "style": 1.3, "ending": 0.8, "pace": 0.5}
    )

    assert values(cloud_cache.refresh_cloud_cache(stocked, NOW), "cached") == [True] * 5
    ids = values(stocked.read("cloud_snapshots"), "snapshot_id")
    assert len(ids) == len(set(ids)) == len(snapshot_rows) + 4


def test_cache_miss_populates_cache_for_next_request(stocked, table):
    requested_df = table(
        "books", book(1, "b1"), book(2, "b1"), book(3, "b3"), book(4, "unknown")
    )
    for is_cached in (False, True):
        result = cloud_cache.get_or_create_book_clouds(stocked, requested_df, NOW)
        assert values(result, "scope_id", "cached") == [
            ("b1", is_cached),
            ("b3", is_cached),
        ]
    assert stocked.read("cloud_snapshots").count() == 2


def test_valid_global_snapshot_is_served_without_malformed_tags(stocked, table):
    snapshot_rows = [
        make_snapshot(1, GLOBAL_CLOUD, "", ["x"]),
        make_snapshot(2, GLOBAL_CLOUD, "", ["a", None, "b"]),
    ]
    stocked.append("cloud_snapshots", table("cloud_snapshots", *snapshot_rows))
    result = cloud_cache.get_or_create_global_cloud(stocked, NOW)
    assert values(snapshots.explode_served_tags(result), "position", "name") == [
        (1, "a"),
        (2, "b"),
    ]
    assert values(snapshots.explode_stored_tags(result), "position", "name") == [
        (1, "a"),
        (3, "b"),
    ]


def test_compaction_keeps_one_unexpired_snapshot_per_scope(stocked, table):
    snapshot_rows = [
        make_snapshot(1, BOOK_CLOUD, "b1", ["expired"], expires=0),
        make_snapshot(2, BOOK_CLOUD, "b1", ["superseded"], created=-5),
        make_snapshot(3, BOOK_CLOUD, "b1", ["kept"], created=-5),
        make_snapshot(4, UPLOAD_CLOUD, "b1", ["orphaned"]),
    ]
    stocked.append("cloud_snapshots", table("cloud_snapshots", *snapshot_rows))
    actions = values(
        cloud_cache.compact_cloud_cache(stocked, NOW), "snapshot_id", "action"
    )
    assert actions == [
        (row["snapshot_id"], row["tags"][0]["name"]) for row in snapshot_rows
    ]
    assert values(stocked.read("cloud_snapshots"), "snapshot_id") == [3]
