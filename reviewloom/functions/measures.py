"""Text features computed from tokens.

A text's word graph and sentences are local to its row, so ranking them during tokenization
avoids both a shuffle and exploding to one row per token.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from reviewloom.functions.segmentation import Tokens
from reviewloom.functions.text import FULL_STOP

# TextRank (Mihalcea and Tarau, 2004), using integer arithmetic for deterministic results.
INITIAL_SCORE = 1_000_000
DAMPING_PERCENT = 85
ITERATIONS = 5


class TextFeature(NamedTuple):
    """A Spark data type and a function that computes one value per text in a batch."""

    data_type: str
    compute: Callable[[Tokens], pa.Array]


def _collect_token_strings(tokens: Tokens, column: str) -> pa.Array:
    return tokens.per_text(tokens.strings(column))


def _get_sentence_indices(tokens: Tokens) -> pa.Array:
    return tokens.per_text(tokens.sentence.astype(np.int32))


def _words(tokens: Tokens) -> pa.Array:
    return _collect_token_strings(tokens.pick(tokens.numbers("is_word")), "word")


def _compute_polarity(tokens: Tokens) -> pa.Array:
    return pa.array(
        _sum_by_group(tokens.text, tokens.numbers("weight"), tokens.text_count)
    )


TOKENS = TextFeature("array<string>", partial(_collect_token_strings, column="word"))
POS_TAGS = TextFeature("array<string>", partial(_collect_token_strings, column="pos"))
TOKEN_SENTENCE_INDICES = TextFeature("array<int>", _get_sentence_indices)
WORDS = TextFeature("array<string>", _words)
POLARITY = TextFeature("bigint", _compute_polarity)


def top_keywords(count: int) -> TextFeature:
    """Build a feature for the top `count` content words by TextRank on the word adjacency graph."""
    return TextFeature(
        "array<struct<keyword:string,score:bigint>>",
        partial(_extract_keywords, count=count),
    )


def top_sentences(count: int) -> TextFeature:
    """Build a feature for the indices of the top `count` sentences, in text order.

    Sentences are ranked by how often their words appear in the text's other sentences.
    """
    return TextFeature("array<int>", partial(_select_top_sentences, count=count))


def _extract_keywords(tokens: Tokens, count: int) -> pa.Array:
    content = tokens.pick(tokens.is_content())
    node_ids, first_token_idx = _factorize_pairs(content.text, content.word)
    num_nodes = len(first_token_idx)
    is_edge = (
        (np.diff(content.text) == 0)
        & (np.diff(content.sentence) == 0)
        & (np.diff(node_ids) != 0)
    )
    left = node_ids[:-1][is_edge]
    right = node_ids[1:][is_edge]
    source = np.append(left, right)
    target = np.append(right, left)
    edge_ids, first_edge_idx = _factorize_pairs(source, target)
    source = source[first_edge_idx]
    target = target[first_edge_idx]
    weight = np.bincount(edge_ids)
    divisor = 100 * _sum_by_group(source, weight, num_nodes)[source]

    scores = np.full(num_nodes, INITIAL_SCORE)
    for _ in range(ITERATIONS):
        # Divide before multiplying to avoid int64 overflow on very long texts.
        quotient, remainder = np.divmod(DAMPING_PERCENT * scores[source], divisor)
        contributions = _sum_by_group(
            target, quotient * weight + remainder * weight // divisor, num_nodes
        )
        scores = INITIAL_SCORE * (100 - DAMPING_PERCENT) // 100 + contributions

    top_idx = _top_k_per_text(content.text[first_token_idx], scores, count)
    keyword_tokens = content.pick(first_token_idx[top_idx])
    columns = [keyword_tokens.strings("word"), pa.array(scores[top_idx])]
    return keyword_tokens.per_text(
        pa.StructArray.from_arrays(columns, ["keyword", "score"])
    )


def _select_top_sentences(tokens: Tokens, count: int) -> pa.Array:
    tokens = tokens.pick((tokens.vocabulary.word != FULL_STOP).to_numpy()[tokens.word])
    sentence_ids, first_token_idx = _factorize_pairs(tokens.text, tokens.sentence)
    content_idx = np.flatnonzero(tokens.is_content())
    distinct_idx = content_idx[
        _factorize_pairs(sentence_ids[content_idx], tokens.word[content_idx])[1]
    ]
    word_ids, _ = _factorize_pairs(tokens.text[distinct_idx], tokens.word[distinct_idx])
    overlap = _sum_by_group(
        sentence_ids[distinct_idx],
        np.bincount(word_ids)[word_ids] - 1,
        len(first_token_idx),
    )
    scores = overlap / np.bincount(
        sentence_ids[distinct_idx], minlength=len(first_token_idx)
    ).clip(1)
    top_idx = np.sort(_top_k_per_text(tokens.text[first_token_idx], scores, count))
    return _get_sentence_indices(tokens.pick(first_token_idx[top_idx]))


def _factorize_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pair IDs, assigned in order of appearance, and the first index of each ID."""
    pair_ids, _ = pd.factorize(major * (int(minor.max(initial=0)) + 1) + minor)
    return pair_ids, np.flatnonzero(
        np.diff(np.maximum.accumulate(pair_ids), prepend=-1)
    )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    sums = np.zeros(num_groups, np.int64)
    np.add.at(sums, group_ids, values)
    return sums


def _top_k_per_text(text_ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each text's top `count` scores, descending. Ties keep input order."""
    order = np.lexsort((-scores, text_ids))
    return order[np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids) < count]
