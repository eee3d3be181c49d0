"""Extractive summaries built from a text's selected sentences."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_count,
    size,
    split,
    transform,
    when,
)

from reviewloom.functions.arrays import bind_once
from reviewloom.functions.text import FULL_STOP, strip

# Minimum code points and full stops needed to summarize. Below either, the full text is used.
MIN_LENGTH = 10
MIN_FULL_STOPS = 2


def is_abridged(text: Column, sentence_indices: Column) -> Column:
    """Return whether the summary uses the selected sentences rather than the full text."""
    return (
        (size(sentence_indices) > 0)
        & (regexp_count(text, lit(FULL_STOP)) >= MIN_FULL_STOPS)
        & (length(strip(text)) >= MIN_LENGTH)
    )


def summary(text: Column, sentence_indices: Column) -> Column:
    """Join the sentences at the 1-based `sentence_indices` into a summary.

    Short texts are returned in full, stripped of surrounding whitespace. Null text yields ''.
    """
    selected_sentences = bind_once(
        split(text, FULL_STOP),
        lambda sentences: transform(
            sentence_indices, lambda idx: strip(get(sentences, idx - 1))
        ),
    )
    summary_text = concat(array_join(selected_sentences, FULL_STOP), lit(FULL_STOP))
    return coalesce(
        when(is_abridged(text, sentence_indices), summary_text), strip(text), lit("")
    )
