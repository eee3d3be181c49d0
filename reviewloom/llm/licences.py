"""Identify licences by looking up digests of canonicalized text, using only Spark SQL.

The canonical form follows the SPDX guidelines for matching licence texts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_repeat,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from reviewloom.llm.corpus import document_key
from reviewloom.llm.licence_catalogue import (
    RESERVED,
    LICENCE_CATEGORIES,
    build_licence_catalogue,
)
from reviewloom.operators.joins import broadcast_if_small, skew_join
from reviewloom.session import repartition_if_needed

# Granularities at which a document is matched against the catalogue, widest first.
SCOPES = ("text", "paragraph", "line", "sentence")

# Substring replacements that normalize spelling variants. They are applied to both sides of the
# lookup, so one entry covers licence and offence, or authorise, organisation and analyse.
SPELLING_REPLACEMENTS = (
    ("&", "and"),
    ("ence", "ense"),
    ("encing", "ensing"),
    ("z", "s"),
    ("our", "or"),
    ("tre", "ter"),
    ("ogue", "og"),
    ("ll", "l"),
    ("gement", "gment"),
    ("programme", "program"),
    ("artefact", "artifact"),
    ("practise", "practice"),
    ("whilst", "while"),
    ("owner", "holder"),
    ("https", "http"),
)

# The phrases before and after each position where a licence body may name the copyright holder.
HOLDER_DELIMITERS = (
    ("neither the name of", "nor the names of"),
    ("software is provided by", "as is and any"),
    ("provided as is and", "disclaims all warranties"),
    ("event shall", "be liable for any"),
    ("recognize copyright laws", "dedicate any and all"),
)
_HOLDER_PATTERN = (
    r"(?:[^\n]|\n(?!\n)){1,80}?"  # a name of up to 80 characters, within one paragraph
)

# Matches a copyright line, up to any "all rights reserved". A symbol, year or placeholder must
# follow "copyright", so licence lines that merely start with that word do not match.
_COPYRIGHT_LINE_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\n(©]*+(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\) *+\d{4})"
    r".*?(?=all rights reserved|$)"
)
_SENTENCE_END_PATTERN = r"[.!?][ \t]"
_SENTENCE_DELIMITER = "\x1f"
_IGNORED_CHARS_PATTERN = rf"[^\p{{L}}\p{{N}}\n{_SENTENCE_DELIMITER}]+"


def canonical_digest(text: Column | str) -> Column:
    """Hash the text, ignoring case, spacing, punctuation, spelling, copyright lines and holders."""
    return _hash_canonical_text(_canonicalize(text))


def scan_licences(
    documents_df: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id`, sorted `licences`, strictest `terms` and widest matching `scope`.

    `catalogue` has columns `(licence, terms, text)` and defaults to `build_licence_catalogue`. The
    full text is looked up, as is each complete paragraph, line and sentence, so notices inside
    longer documents are detected. A licence that is only mentioned within a sentence is not
    reported, nor is "all rights reserved" when a licence also matches. `digest` is the
    `canonical_digest` of the full text; recurring unknown digests are candidates for the catalogue.

    `partial` is true if a licence was matched by its first paragraph and the full text is not a
    known licence. Clauses may have been added or changed, so `terms` then needs manual review. A
    catalogue flags such paragraphs in an optional `partial` column.

    Null, empty and unmatched texts have no licences, and null `terms` and `scope`. Duplicate rows
    are preserved. Texts are read once and never shuffled.
    """
    catalogue = (
        build_licence_catalogue(documents_df.sparkSession)
        if catalogue is None
        else catalogue
    )
    partial_col = (
        "partial" if "partial" in catalogue.columns else lit(False).alias("partial")
    )
    lookup_df = catalogue.select(
        canonical_digest("text").alias("digest"), "licence", "terms", partial_col
    )
    lookup_df = lookup_df.filter(col("digest") != canonical_digest(lit(""))).distinct()
    canonical_df = repartition_if_needed(documents_df).select(
        document_key().alias("document"), _canonicalize("text").alias("canonical")
    )
    segments_df = canonical_df.select(
        "document", posexplode(_digests_by_scope()).alias("scope", "digests")
    )
    segments_df = segments_df.select(
        "document", "scope", explode_outer("digests").alias("digest")
    )

    is_full_text = col("scope") == 0
    is_match = col("licence").isNotNull()
    joined_df = skew_join(segments_df, broadcast_if_small(lookup_df), "digest", "left")
    matches_df = (
        joined_df.filter(is_full_text | is_match)
        .groupBy("document")
        .agg(
            collect_set(when(is_match, struct("licence", "terms"))).alias("matches"),
            F.min(when(is_match, col("scope"))).alias("scope"),
            F.min(when(is_full_text, col("digest"))).alias("digest"),
            bool_and(when(is_full_text, col("partial"))).alias("whole_is_partial"),
            bool_or("partial").alias("any_is_partial"),
            count_if(is_full_text).cast("int").alias("rows"),
        )
    )
    non_reserved_matches = F.filter(
        "matches", lambda match: ~match["terms"].eqNullSafe(RESERVED)
    )
    reported_matches = when(
        size(non_reserved_matches) > 0, non_reserved_matches
    ).otherwise(col("matches"))
    strictest_terms = try_element_at(
        array_intersect(lit([*LICENCE_CATEGORIES]), reported_matches["terms"]), lit(-1)
    )
    return matches_df.withColumn(
        "each_row", explode(array_repeat(lit(True), "rows"))
    ).select(
        "document.doc_id",
        sort_array(reported_matches["licence"]).alias("licences"),
        strictest_terms.alias("terms"),
        get(lit([*SCOPES]), "scope").alias("scope"),
        "digest",
        coalesce("whole_is_partial", "any_is_partial", lit(False)).alias("partial"),
    )


def _canonicalize(text: Column | str) -> Column:
    """Normalize the text to its significant letters and digits, newlines and sentence delimiters."""
    without_copyright = regexp_replace(
        lower(coalesce(text, lit(""))), _COPYRIGHT_LINE_PATTERN, ""
    )
    normalized = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        SPELLING_REPLACEMENTS,
        without_copyright,
    )
    delimited = regexp_replace(normalized, _SENTENCE_END_PATTERN, _SENTENCE_DELIMITER)
    letters = regexp_replace(delimited, _IGNORED_CHARS_PATTERN, "")
    return reduce(_strip_copyright_holder, HOLDER_DELIMITERS, letters)


def _strip_copyright_holder(letters: Column, place: tuple[str, str]) -> Column:
    """Remove the holder name between the two phrases in `place`, regardless of line wrapping."""
    before, after = (
        reduce(
            lambda acc, pair: acc.replace(*pair), SPELLING_REPLACEMENTS, phrase
        ).split()
        for phrase in place
    )
    pattern = r"\n?".join(before) + _HOLDER_PATTERN + r"\n?".join(after)
    return regexp_replace(letters, pattern, "".join(before + after))


def _hash_canonical_text(canonical_text: Column) -> Column:
    return xxhash64(
        replace(replace(canonical_text, lit(_SENTENCE_DELIMITER)), lit("\n"))
    )


def _digests_by_scope() -> Column:
    """Return the distinct digests of the document's segments for each scope in `SCOPES`."""
    text = replace(col("canonical"), lit(_SENTENCE_DELIMITER))
    paragraphs = transform(
        split(text, "\n\n"), lambda paragraph: replace(paragraph, lit("\n"))
    )
    segments_by_scope = (
        paragraphs,
        split(text, "\n"),
        split("canonical", f"[\n{_SENTENCE_DELIMITER}]"),
    )
    digests = (
        transform(segments, lambda segment: xxhash64(segment))
        for segments in segments_by_scope
    )
    return array(
        array(_hash_canonical_text(col("canonical"))), *map(array_distinct, digests)
    )
