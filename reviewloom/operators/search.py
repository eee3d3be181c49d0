"""Search the catalogue for many patterns at once.

A keyword is a case-insensitive Java regular expression that may match anywhere in a title or
author. Most keywords require a literal substring, which is looked up in an n-gram index of the
books. Keywords without a required literal fall back to a full scan.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    concat_ws,
    contains,
    explode,
    isnotnull,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    try_reflect,
    when,
)

from reviewloom.functions.text import fold_case, distinct_substrings
from reviewloom.operators.catalogue import deduplicate_books
from reviewloom.operators.joins import choose_join_hint, skew_join, without
from reviewloom.session import materialize, get_parallelism

NGRAM_LENGTH = 3

_REGEX_METACHARACTERS = r"[\\.\[\]{}()*+?^$|]"
_SEARCH_FIELDS = ("book_title", "author")


class SearchResult(NamedTuple):
    """The search matches, and the invalid keywords that could not be evaluated."""

    found: DataFrame
    invalid: DataFrame


def search_books(
    books: DataFrame, keywords: DataFrame, literal: bool = False
) -> SearchResult:
    """Return one row per distinct, non-empty `keyword` and matching book, with title and author.

    A keyword is invalid if it does not compile as a regular expression, or if matching it against
    any book overflows the stack. With `literal`, regex metacharacters in keywords are escaped.
    """
    keyword = col("keyword")
    regex = (
        regexp_replace(keyword, _REGEX_METACHARACTERS, r"\\$0") if literal else keyword
    )
    pattern = concat(lit("(?iu)"), regex)
    required_literal = fold_case(
        keyword if literal else _extract_required_literal(keyword)
    )
    is_valid_regex = _try_regex_match(lit(""), pattern).isNotNull()
    queries = materialize(
        keywords.filter(keyword != "")
        .select(keyword)
        .distinct()
        .withColumns(
            {"pattern": pattern, "needle": when(is_valid_regex, required_literal)}
        )
    )
    apply_join_hint = choose_join_hint(queries)
    repartitioned = books.repartition(get_parallelism(books.sparkSession), "book_id")
    catalogue = deduplicate_books(repartitioned).select("book_id", *_SEARCH_FIELDS)

    case_folded = catalogue.withColumn(
        "haystack", fold_case(concat_ws("\n", *_SEARCH_FIELDS))
    )
    ngram_index = case_folded.withColumn(
        "gram", explode(distinct_substrings(col("haystack"), NGRAM_LENGTH))
    )
    probes = queries.withColumn("gram", substring("needle", 1, NGRAM_LENGTH))
    index_candidates = skew_join(ngram_index, apply_join_hint(probes), "gram").filter(
        contains("haystack", "needle")
    )
    scan_candidates = catalogue.crossJoin(
        apply_join_hint(queries.filter("needle = ''"))
    )

    title_match, author_match = (
        isnotnull(f) & _try_regex_match(col(f), col("pattern")) for f in _SEARCH_FIELDS
    )
    match_results = materialize(
        scan_candidates.union(index_candidates.select(*scan_candidates.columns))
        .select(
            "keyword", *catalogue.columns, (title_match | author_match).alias("matches")
        )
        .filter(~col("matches").eqNullSafe(False))
    )
    overflowed = match_results.filter("matches IS NULL").select("keyword").distinct()
    malformed = queries.filter("needle IS NULL").select("keyword")
    matches = without(match_results, "keyword", overflowed).drop("matches")
    return SearchResult(matches, malformed.union(overflowed))


def _extract_required_literal(pattern: Column) -> Column:
    """Extract the longest literal required in every match, before any group, class or escape."""
    prefix = regexp_replace(pattern, r"(?s)(?:.?[{\\]|[(\[]).*", "")
    literals = split(prefix, r"(?s).[*?]+|[.*+?^$]")
    longest = array_max(
        transform(literals, lambda part: struct(length(part), part.alias("run")))
    )
    return when(pattern.contains("|"), "").otherwise(longest["run"])


def _try_regex_match(text: Column, pattern: Column) -> Column:
    """Return whether `text` contains a match, or null if matching raises an error.

    Uses reflection because a stack overflow in Spark's built-in regex functions kills the executor.
    """
    method = lit("org.apache.commons.lang3.RegExUtils"), lit("replaceFirst")
    return try_reflect(*method, text, pattern, lit("$0.")) != text
