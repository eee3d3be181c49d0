"""Comment queries for book pages: sentiment counts, previews, filtering and pagination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    try_add,
    try_divide,
    try_multiply,
    when,
)

from reviewloom.functions.arrays import collect_in_order, or_empty
from reviewloom.operators.catalogue import book_ids, deduplicate_books
from reviewloom.operators.clouds import (
    BOOK_CLOUD_CONFIG,
    CloudConfig,
    build_book_tag_clouds,
)
from reviewloom.operators.joins import (
    broadcast_if_small,
    make_id_filter,
    filter_by_ids,
    choose_join_hint,
    skew_join,
)
from reviewloom.operators.ranking import with_row_number, top_k
from reviewloom.schemas import BOOK_FIELDS, NEGATIVE, POSITIVE
from reviewloom.session import materialize

# The sentiment value each filter matches, and the display labels of the two chart slices.
SENTIMENT_FILTERS = {"positive": POSITIVE, "negative": NEGATIVE}
NO_FILTER = "all"
CHART_LABELS = {"positive": "正面评论", "negative": "负面评论"}

PREVIEW_SIZE = 5
PAGE_SIZE = 20
SENTIMENT_COUNT_COLUMNS = ["total", "positive", "negative"]

_COMMENT_LIST_KEYS = ["book_id", "sentiment_filter"]
_BLOCK_BITS = 6
_MAX_LONG = 2**63 - 1


def sentiment_count_exprs() -> list[Column]:
    """Return the `total`, `positive` and `negative` aggregates. `total` includes unclassified comments."""
    class_counts = [
        count_if(col("sentiment") == value).alias(name)
        for name, value in SENTIMENT_FILTERS.items()
    ]
    return [count("*").alias("total"), *class_counts]


def with_sentiment_counts(books: DataFrame, comments: DataFrame) -> DataFrame:
    """Add sentiment counts to `books` (one row per book), using 0 for books without comments."""
    counts = comments.groupBy("book_id").agg(*sentiment_count_exprs())
    return books.join(counts, "book_id", "left").fillna(0, SENTIMENT_COUNT_COLUMNS)


def compute_sentiment_shares(books: DataFrame, comments: DataFrame) -> DataFrame:
    """Return two chart slices per book, each with its `percent` of the classified comments."""
    slices = [
        struct(lit(label).alias("name"), col(count_col).alias("value"))
        for count_col, label in CHART_LABELS.items()
    ]
    percent = try_divide(100 * col("value"), col("positive") + col("negative"))
    return (
        with_sentiment_counts(book_ids(books), comments)
        .select("*", inline(array(*slices)))
        .select("book_id", "name", "value", percent.alias("percent"), "total")
    )


def build_comment_previews(comments: DataFrame, n: int = PREVIEW_SIZE) -> DataFrame:
    """Collect the content of each book's first `n` stored comments into `preview`."""
    earliest = top_k(comments, ["row_id"], n, ["book_id"])
    return earliest.groupBy("book_id").agg(
        collect_in_order(col("content"), "rank").alias("preview")
    )


def top_tags(comments: DataFrame, config: CloudConfig = BOOK_CLOUD_CONFIG) -> DataFrame:
    """Return each book's tag cloud as one row with parallel arrays `top_tags` and `tag_counts`."""
    ranked = collect_in_order(struct("name", "total_count"), "tag_rank")
    return (
        build_book_tag_clouds(comments, config)
        .groupBy("book_id")
        .agg(
            ranked["name"].alias("top_tags"), ranked["total_count"].alias("tag_counts")
        )
    )


def build_book_profiles(books: DataFrame, comments: DataFrame) -> DataFrame:
    """Build each book's detail page data. Each input is reduced to one row per book before joining."""
    array_cols = ("top_tags", "tag_counts", "preview")
    return (
        with_sentiment_counts(deduplicate_books(books).select(*BOOK_FIELDS), comments)
        .join(top_tags(comments), "book_id", "left")
        .join(build_comment_previews(comments), "book_id", "left")
        .withColumns({name: or_empty(name) for name in array_cols})
    )


def sentiment_filter(requested: Column) -> Column:
    """Normalize a requested sentiment filter, mapping unrecognized values to `NO_FILTER`."""
    return when(requested.isin(*SENTIMENT_FILTERS), requested).otherwise(NO_FILTER)


def filter_comments(comments: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the comments matching each distinct `(book_id, sentiment_filter)`, with the filter column."""
    predicate = col("sentiment_filter") == NO_FILTER
    for name, value in SENTIMENT_FILTERS.items():
        predicate |= (col("sentiment_filter") == name) & (col("sentiment") == value)
    distinct_filters = broadcast_if_small(
        filters.select(*_COMMENT_LIST_KEYS).distinct()
    )
    return skew_join(comments, distinct_filters, "book_id").filter(predicate)


def paginate_comments(
    requests: DataFrame, books: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return the requested pages of comments for catalogued books, newest first.

    A request has `request_id`, `book_id`, `sentiment_filter`, and unparsed `page` and `per_page`.
    Row numbers are computed once per book and filter, on ids only and distributed across tasks.
    Requests are range-joined to them by bucketing positions into blocks. Comment text is joined
    last, and only for the requested books.
    """
    pages = _with_page_range(filter_by_ids(requests, "book_id", book_ids(books)))
    comments = make_id_filter(requests, "book_id")(comments)
    filtered = filter_comments(comments.select("row_id", "book_id", "sentiment"), pages)
    numbered = with_row_number(
        filtered.select(*_COMMENT_LIST_KEYS, "row_id"),
        [desc("row_id")],
        _COMMENT_LIST_KEYS,
        size_into="total",
    )
    totals = numbered.filter(col("position") == 1).select(*_COMMENT_LIST_KEYS, "total")

    def to_block(position: Column) -> Column:
        return shiftright(position, _BLOCK_BITS)

    blocks = sequence(to_block(col("first")), to_block(least("last", "total")))
    page_blocks = (
        skew_join(pages, totals, _COMMENT_LIST_KEYS)
        .filter(col("first") <= col("total"))
        .select(
            "request_id",
            *_COMMENT_LIST_KEYS,
            "first",
            "last",
            explode(blocks).alias("block")
        )
    )
    page_rows = materialize(
        skew_join(
            page_blocks,
            numbered.withColumn("block", to_block(col("position"))),
            [*_COMMENT_LIST_KEYS, "block"],
        )
        .filter(col("position").between(col("first"), col("last")))
        .select("request_id", "position", "book_id", "row_id", "total")
    )
    join_hint = choose_join_hint(page_rows)
    if join_hint is not broadcast:
        comments = _filter_to_page_bounds(comments, page_rows)
    return skew_join(comments, join_hint(page_rows.drop("book_id")), "row_id")


def _filter_to_page_bounds(comments: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Filter comments to each book's `row_id` range in `page_rows`, so less text is shuffled."""
    bound_exprs = F.min("row_id").alias("oldest"), F.max("row_id").alias("newest")
    bounds = broadcast_if_small(page_rows.groupBy("book_id").agg(*bound_exprs))
    joined = skew_join(comments, bounds, "book_id")
    return joined.filter("row_id BETWEEN oldest AND newest").drop("oldest", "newest")


def _with_page_range(requests: DataFrame) -> DataFrame:
    """Add the `first` and `last` requested positions, dropping requests with `page` or `per_page` below 1."""

    def is_null_or_integer(col_name: str) -> Column:
        return isnull(col_name) | col(col_name).rlike(r"\A[+-]?[0-9]+\z")

    def parse_or_default(col_name: str, default: int) -> Column:
        overflow_value = when(col(col_name).startswith("-"), -1).otherwise(_MAX_LONG)
        is_valid = (
            is_null_or_integer("page")
            & is_null_or_integer("per_page")
            & isnotnull(col_name)
        )
        value = coalesce(col(col_name).try_cast("long"), overflow_value)
        return when(is_valid, value).otherwise(default)

    page, per_page = col("page"), col("per_page")
    return (
        requests.withColumns(
            {
                "page": parse_or_default("page", 1),
                "per_page": parse_or_default("per_page", PAGE_SIZE),
            }
        )
        .filter((page >= 1) & (per_page >= 1))
        .withColumns(
            {
                "first": try_add(try_multiply(page - 1, per_page), lit(1)),
                "last": coalesce(try_multiply(page, per_page), lit(_MAX_LONG)),
            }
        )
    )
