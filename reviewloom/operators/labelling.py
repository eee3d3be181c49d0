"""Extract labels from comment parses: rows of `row_id`, `words`, `pos` and `arcs` from any parser."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, inline, lit, when

from reviewloom.functions import labels
from reviewloom.functions.labels import DEFAULT_RULES, LabelRules

_PARSE_COLUMNS = ("words", "pos", "arcs")


def _with_keywords(parses: DataFrame, comments: DataFrame) -> DataFrame:
    return parses.join(comments.select("row_id", "keywords"), "row_id")


def _merged_labels_expr(rules: LabelRules) -> Column:
    words, pos, arcs, keywords = map(col, (*_PARSE_COLUMNS, "keywords"))
    return labels.final_labels(
        keywords,
        labels.extract_keyword_arc_labels(words, pos, arcs, keywords, rules),
        labels.extract_noun_pairs(words, pos, rules)["label"],
        rules=rules,
    )


def extract_noun_pair_labels(
    parses: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per pair of adjacent nouns, where `idx` is the position of the first noun."""
    pairs = labels.extract_noun_pairs(col("words"), col("pos"), rules)
    return parses.select("row_id", inline(pairs))


def extract_dependency_labels(
    parses: DataFrame, comments: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Return each comment's distinct arc labels that match a keyword by character or by word."""
    candidate_labels = labels.arc_labels(
        *map(col, (*_PARSE_COLUMNS, "keywords")), rules
    )
    return (
        _with_keywords(parses, comments)
        .select("row_id", inline(candidate_labels))
        .filter(col("by_char") | col("by_word"))
        .groupBy("row_id", "label")
        .agg(bool_or("by_char").alias("by_char"), bool_or("by_word").alias("by_word"))
    )


def merge_labels(
    parses: DataFrame, comments: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Return each parsed comment's final `labels`: keywords, then arc labels, then noun pairs."""
    return _with_keywords(parses, comments).select(
        "row_id", _merged_labels_expr(rules).alias("labels")
    )


def relabel(
    comments: DataFrame, parses: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Recompute `labels` for comments that have a parse, leaving the other comments unchanged."""
    parsed = parses.select("row_id", *_PARSE_COLUMNS, lit(True).alias("parsed"))
    updated_labels = when(col("parsed"), _merged_labels_expr(rules)).otherwise(
        col("labels")
    )
    relabelled = comments.join(parsed, "row_id", "left").withColumn(
        "labels", updated_labels
    )
    return relabelled.select(*comments.columns)
