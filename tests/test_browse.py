"""Tests for search, pagination and display formatting."""

import re

import pytest
from pyspark.sql.functions import col

from reviewloom.functions.formatting import size_text, to_utc_date, format_utc_timestamp
from reviewloom.operators import comments, search, uploads
from tests.builders import NOW, book, make_comment, hours_from_now, values

TITLES = [
    "Café Noir",
    "CAFÉ",
    "vol.3",
    "volX3",
    "Straße",
    "ΟΔΟΣ İz",
    "a\nb",
    "(上)",
    "",
    None,
]


@pytest.fixture(scope="module")
def books(table):
    rows = [book(n, f"b{n}", title) for n, title in enumerate(TITLES)]
    extra_rows = [
        book(50, "b0", "later copy"),
        book(51, None, "café"),
        book(52, "w", None, author="𠮷庐"),
    ]
    return table("books", *rows, *extra_rows)


def _collect_hits(matches_df) -> dict:
    hits = {}
    for keyword, book_id in values(matches_df, "keyword", "book_id"):
        hits.setdefault(keyword, []).append(book_id)
    return hits


def test_search_treats_keywords_as_case_insensitive_regex(spark, books):
    expected = {
        "café": ["b0", "b1"],
        "É N": ["b0"],
        "vol.3": ["b2", "b3"],
        "ß": ["b4"],
        "οδοσ iz": ["b5"],
        "a\nb": ["b6"],
        "(上)": ["b7"],
        "^$": ["b8"],
        "𠮷": ["w"],
        "(?<=caf)é$": ["b1"],
    }
    unmatched = ["strasse", "later", "noir\n", "[上", "*书", "", None]
    keywords = spark.createDataFrame(
        [(k,) for k in [*expected, *unmatched] * 2], "keyword string"
    )
    matches_df, invalid_df = search.search_books(books, keywords)
    assert _collect_hits(matches_df) == expected
    assert values(invalid_df, "keyword") == ["*书", "[上"]


def test_literal_search_does_not_interpret_regex_metacharacters(spark, books):
    keywords = spark.createDataFrame([("VOL.3",), ("(上",), ("\\",)], "keyword string")
    matches_df = search.search_books(books, keywords, literal=True).found
    assert _collect_hits(matches_df) == {"VOL.3": ["b2"], "(上": ["b7"]}


def test_pagination_covers_all_rows_and_handles_edge_case_params(spark, table):
    comment_rows = [
        make_comment(n * n, "hot", sentiment="负面" if n % 3 else "正面")
        for n in range(1, 601)
    ]
    huge_number = "9" * 50
    cases = {
        (None, None): range(1, 21),
        ("+2", "007"): range(8, 15),
        ("3", "x"): range(1, 21),
        ("2\n", "5"): range(1, 21),
        ("３", "5"): range(1, 21),
        ("4", "199"): range(598, 601),
        ("1", huge_number): range(1, 601),
        ("2", huge_number): [],
        (huge_number, "2"): [],
        ("-" + huge_number, "-5"): [],
        ("0", "5"): [],
        ("1", "0"): [],
        ("31", "20"): [],
    }
    rows = [(n, "hot", "all", *params) for n, params in enumerate(cases)]
    rows += [(100 + page, "hot", "positive", str(page), "70") for page in range(1, 5)]
    rows += [(200, "uncatalogued", "all", None, None), (201, None, "all", None, None)]
    columns = ["request_id", "book_id", "sentiment_filter", "page", "per_page"]
    pages = comments.paginate_comments(
        spark.createDataFrame(rows, columns),
        table("books", book(1, "hot"), book(2, "hot")),
        table("book_comments", *comment_rows, make_comment(0, "uncatalogued")),
    )
    expected = [
        (n, position, (601 - position) ** 2, 600)
        for n, positions in enumerate(cases.values())
        for position in positions
    ]
    expected += [
        (101 + (p - 1) // 70, p, (603 - 3 * p) ** 2, 200) for p in range(1, 201)
    ]
    assert values(pages, "request_id", "position", "row_id", "total") == expected


def test_book_without_comments_has_zero_counts_and_empty_arrays(table):
    books = table("books", book(1, "b"))
    comments_df = table("book_comments", make_comment(1, "other"))
    profile = comments.build_book_profiles(books, comments_df)
    assert values(profile, "total", "top_tags", "tag_counts", "preview") == [
        (0, [], [], [])
    ]
    assert (
        values(
            comments.compute_sentiment_shares(books, comments_df), "value", "percent"
        )
        == [(0, None)] * 2
    )


def test_size_text_rounds_half_even_to_two_decimals(spark):
    expected = {
        -5: "-5.00 B",
        0: "0.00 B",
        1023: "1023.00 B",
        1024: "1.00 KB",
        1152: "1.12 KB",
        1408: "1.38 KB",
        2**20 - 1: "1024.00 KB",
        2**40 + 2**37 + 1: "1.13 TB",
        2**63 - 1: "8388608.00 TB",
    }
    sizes = spark.createDataFrame([(size,) for size in expected], "size long")
    formatted_df = sizes.withColumn("text", size_text(col("size")))
    assert dict(values(formatted_df, "size", "text")) == expected


def test_timestamps_are_formatted_in_utc_regardless_of_session_time_zone(
    table, settings
):
    settings({"spark.sql.session.timeZone": "Asia/Shanghai"})
    uploads_df = table(
        "uploads", {"upload_id": "u", "upload_time": hours_from_now(-1e-7)}
    )
    formatted_df = uploads_df.select(
        format_utc_timestamp("upload_time"), to_utc_date("upload_time").cast("string")
    )
    assert tuple(formatted_df.first()) == ("2024-06-30 23:59:59", "2024-06-30")


def test_history_is_newest_first_and_queue_is_oldest_first(table):
    records = table(
        "uploads",
        {"upload_id": "a", "status": "queued", "upload_time": NOW, "queue_position": 9},
        {"upload_id": "b", "status": "queued", "upload_time": NOW},
        {"upload_id": "c", "status": "queued"},
        {"upload_id": "d", "upload_time": hours_from_now(1), "queue_position": 7},
    )
    history = uploads.build_upload_history(records)
    assert values(history, "position", "upload_id", "status", "queue_position") == [
        (1, "d", "pending", 7),
        (2, "b", "queued", 4),
        (3, "a", "queued", 3),
        (4, "c", "queued", 2),
    ]


def test_regex_stack_overflow_is_reported_without_affecting_other_patterns(
    spark, table
):
    titles = ["ab" * 10_000, "color", "colour", "a.b", "xxy", "山路（新版）"]
    books_df = table(
        "books", *(book(n, str(n), title) for n, title in enumerate(titles))
    )
    patterns = [
        "colou?r",
        "^co.*ur$",
        r"a\.b",
        "qx{0}|y$",
        "xz{0,2}y",
        "x+?y",
        "山(路)?",
        "[a]b$",
    ]
    keywords = spark.createDataFrame(
        [(p,) for p in [*patterns, "(a|b)*c"]], "keyword string"
    )
    matches_df, invalid_df = search.search_books(books_df, keywords)
    assert values(invalid_df, "keyword") == ["(a|b)*c"]
    assert values(matches_df, "keyword", "book_title") == sorted(
        (pattern, title)
        for pattern in patterns
        for title in titles
        if re.search(pattern, title)
    )
