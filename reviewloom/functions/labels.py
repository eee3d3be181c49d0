"""Rule-based label extraction, as array expressions over words, POS tags and dependency arcs."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    concat,
    exists,
    get,
    greatest,
    left,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from reviewloom.functions.arrays import element_at_or_null, size_or_zero, or_empty

# Semantic relations, grouped by whether the head or the dependent comes first in the label.
HEAD_FIRST_RELATIONS = ("Exp", "Cont", "Datv", "eResu", "ePurp", "eCau")
DEPENDENT_FIRST_RELATIONS = (
    "Desc",
    "mNeg",
    "mDegr",
    "mMod",
    "mFreq",
    "mTime",
    "mScope",
    "mPoss",
)
# POS tag prefixes for nouns, verbs and adjectives.
NOUN, VERB, ADJECTIVE = "N", "V", "JJ"
# Punctuation that is not allowed in a final label.
FORBIDDEN_PUNCTUATION = "，。：；、"


class LabelRules(NamedTuple):
    """Label extraction settings. The defaults target Chinese, which has no word separator.

    An arc label must match a keyword: either the whole label is a keyword, or one of its
    characters (`match="char"`) or one of its two words (`match="word"`) is.
    """

    shortest: int = 2
    longest: int = 8
    per_text: int = 10
    separator: str = ""
    match: str = "char"

    def join(self, first: Column, second: Column) -> Column:
        return concat(first, lit(self.separator), second)

    def fits(self, label: Column) -> Column:
        return length(label).between(self.shortest, self.longest)


DEFAULT_RULES = LabelRules()


def extract_noun_pairs(
    words: Column, pos_tags: Column, rules: LabelRules = DEFAULT_RULES
) -> Column:
    """Return `(idx, label)` for each pair of adjacent nouns, left to right. Pairs may overlap."""
    start_positions = F.filter(
        sequence(lit(1), greatest(size_or_zero(words) - 1, lit(1))),
        lambda idx: get(pos_tags, idx - 1).startswith(NOUN)
        & get(pos_tags, idx).startswith(NOUN),
    )
    pairs = transform(
        start_positions,
        lambda idx: struct(
            idx.alias("idx"),
            rules.join(get(words, idx - 1), get(words, idx)).alias("label"),
        ),
    )
    return F.filter(pairs, lambda pair: rules.fits(pair["label"]))


def arc_labels(
    words: Column,
    pos_tags: Column,
    arcs: Column,
    keywords: Column,
    rules: LabelRules = DEFAULT_RULES,
) -> Column:
    """Return `(label, by_char, by_word)` for each arc that yields a label, in arc order."""

    def is_open_class(position: Column) -> Column:
        pos_tag = element_at_or_null(pos_tags, position)
        return left(pos_tag, lit(1)).isin(NOUN, VERB) | pos_tag.startswith(ADJECTIVE)

    def build_candidate(arc: Column) -> Column:
        """Return the array `[label, dependent, head]` for an arc."""
        dependent = element_at_or_null(words, arc["idx"])
        head = element_at_or_null(words, arc["head"])
        label = when(
            arc["rel"].isin(*HEAD_FIRST_RELATIONS), rules.join(head, dependent)
        ).otherwise(rules.join(dependent, head))
        return array(label, dependent, head)

    def flag_keyword_matches(candidate: Column) -> Column:
        label = candidate[0]
        by_char = exists(
            keywords,
            lambda word: label.contains(word) & ((length(word) == 1) | (word == label)),
        )
        by_word = arrays_overlap(candidate, keywords)
        return struct(
            label.alias("label"),
            by_char.eqNullSafe(True).alias("by_char"),
            by_word.eqNullSafe(True).alias("by_word"),
        )

    eligible_arcs = F.filter(
        or_empty(arcs),
        lambda arc: arc["rel"].isin(*HEAD_FIRST_RELATIONS, *DEPENDENT_FIRST_RELATIONS)
        & (is_open_class(arc["idx"]) | is_open_class(arc["head"])),
    )
    valid_candidates = F.filter(
        transform(eligible_arcs, build_candidate), lambda x: rules.fits(x[0])
    )
    return transform(valid_candidates, flag_keyword_matches)


def extract_keyword_arc_labels(
    words: Column,
    pos_tags: Column,
    arcs: Column,
    keywords: Column,
    rules: LabelRules = DEFAULT_RULES,
) -> Column:
    """Return the arc labels that match a keyword."""
    candidates = arc_labels(words, pos_tags, arcs, keywords, rules)
    return F.filter(candidates, lambda candidate: candidate[f"by_{rules.match}"])[
        "label"
    ]


def final_labels(*label_arrays: Column, rules: LabelRules = DEFAULT_RULES) -> Column:
    """Return up to `rules.per_text` distinct valid labels, with earlier arrays taking priority."""
    candidates = F.filter(
        concat(*map(or_empty, label_arrays)),
        lambda label: rules.fits(label) & ~label.rlike(f"[{FORBIDDEN_PUNCTUATION}]"),
    )
    return F.slice(array_distinct(candidates), 1, rules.per_text)
