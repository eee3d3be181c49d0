"""Vectorized word segmentation using forward maximum matching.

Spark has no built-in expression for dictionary matching, so this runs inside an Arrow UDF. It
processes all code points in a batch at once instead of looping over texts or tokens.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from reviewloom.functions.text import FULL_STOP

UNKNOWN_POS, PUNCTUATION_POS = "X", "PU"

_OTHER, _LETTER, _HAN, _SPACE = range(4)
_CHAR_TYPE_PATTERN = regex.compile(
    r"([[\p{L}\p{N}]--\p{sc=Han}])|(\p{sc=Han})|(\p{White_Space})", regex.V1
)
_CODE_POINT_BITS = 21
_END_OF_TEXT = 0xDFFF  # Sentinel: surrogates never occur in well-formed texts or words


class Tokens(NamedTuple):
    """The tokens of a batch in reading order, stored as parallel arrays."""

    text_count: int
    text: np.ndarray  # 0-based text index within the batch
    sentence: np.ndarray  # 1-based sentence index within the text
    word: np.ndarray  # Row index into `vocabulary`
    vocabulary: (
        pd.DataFrame
    )  # word, pos, weight, is_word and is_stop per distinct token

    def numbers(self, column: str) -> np.ndarray:
        """Look up a numeric or boolean vocabulary column for each token."""
        return self.vocabulary[column].to_numpy()[self.word]

    def strings(self, column: str) -> pa.Array:
        """Look up a string vocabulary column for each token."""
        return pa.array(self.vocabulary[column], pa.string()).take(self.word)

    def pick(self, indexer: np.ndarray) -> "Tokens":
        """Select tokens by boolean mask or index array."""
        return self._replace(
            text=self.text[indexer],
            sentence=self.sentence[indexer],
            word=self.word[indexer],
        )

    def is_content(self) -> np.ndarray:
        """Return a mask of the tokens that are neither punctuation nor stop words."""
        return self.numbers("is_word") & ~self.numbers("is_stop")

    def per_text(self, values: pa.Array | np.ndarray) -> pa.ListArray:
        """Group per-token values into one list per text."""
        offsets = np.searchsorted(self.text, np.arange(self.text_count + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_index(entries: pd.DataFrame) -> dict:
    """Index dictionary entries by word and build a trie of the lexicon words.

    Edge `i` of the trie is stored as `parent << 21 | code point` and leads to node `i + 1`.
    """
    edges: dict[int, int] = {}
    terminal_nodes = []
    for word in entries.word[entries.in_lexicon]:
        node = 0
        for code_point in map(ord, word):
            node = edges.setdefault(
                node << _CODE_POINT_BITS | code_point, len(edges) + 1
            )
        terminal_nodes.append(node)
    is_terminal = np.zeros(len(edges) + 1, bool)
    is_terminal[terminal_nodes] = True
    return {
        "edges": pd.Index(np.fromiter(edges, np.int64)),
        "ends_word": is_terminal,
        "words": pd.Index(entries.word),
        # Append a default for out-of-vocabulary words, which are looked up at index -1.
        "pos": np.append(entries.pos.to_numpy(object), UNKNOWN_POS),
        "weight": np.append(entries.weight.to_numpy(np.int64), 0),
        "is_stop": np.append(entries.is_stop.to_numpy(bool), False),
    }


def segment(texts: list[str], index: dict) -> Tokens:
    """Tokenize into dictionary words, single Han characters, alphanumeric runs and punctuation."""
    batch_text = "\n".join([*texts, ""])
    code_points = np.frombuffer(batch_text.encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    char_types = _classify_code_points(code_points)
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64) + 1)
    code_points[text_ends - 1] = _END_OF_TEXT

    is_start = _find_token_starts(
        _find_longest_matches(code_points, np.flatnonzero(char_types == _HAN), index)
    )
    is_unmatched_letter = is_start & (char_types == _LETTER)
    is_start[1:] &= ~(is_unmatched_letter[1:] & is_unmatched_letter[:-1])
    starts = np.flatnonzero(is_start)
    is_non_space = char_types[starts] != _SPACE
    encoded_tokens = (
        _split_at_offsets(batch_text, starts).filter(is_non_space).dictionary_encode()
    )
    starts = starts[is_non_space]

    form_ids = encoded_tokens.indices.to_numpy()
    form_types = np.zeros(len(encoded_tokens.dictionary), np.uint8)
    form_types[form_ids] = char_types[starts]
    form_to_word, vocabulary = _build_vocabulary(
        encoded_tokens.dictionary, form_types, index
    )

    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_ends), prepend=0)
    )
    full_stop_cumsum = np.append(0, np.cumsum(code_points == ord(FULL_STOP)))
    sentence_ids = (
        1
        + full_stop_cumsum[starts]
        - full_stop_cumsum[np.append(0, text_ends)][text_ids]
    )
    return Tokens(
        len(texts), text_ids, sentence_ids, form_to_word[form_ids], vocabulary
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    char_types = np.zeros(len(counts), np.uint8)
    for code_point in np.flatnonzero(counts):
        match = _CHAR_TYPE_PATTERN.match(chr(code_point))
        char_types[code_point] = match.lastindex if match else _OTHER
    return char_types[code_points]


def _find_longest_matches(
    code_points: np.ndarray, starts: np.ndarray, index: dict
) -> np.ndarray:
    """Return the length of the longest dictionary match at each position, or 1 if there is none.

    The trie is traversed for all start positions at once.
    """
    lengths = np.ones(len(code_points), np.int64)
    nodes, depth = np.zeros(len(starts), np.int64), 0
    while len(starts):
        nodes = (
            index["edges"].get_indexer(
                nodes << _CODE_POINT_BITS | code_points[starts + depth]
            )
            + 1
        )
        starts = starts[nodes > 0]
        nodes = nodes[nodes > 0]
        depth = depth + 1
        lengths[starts[index["ends_word"][nodes]]] = depth
    return lengths


def _find_token_starts(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the token start positions for a greedy left-to-right scan.

    A position that no earlier match spans is always a token start, so these seed the search.
    """
    positions = np.arange(len(lengths))
    next_positions = positions + lengths
    is_start = np.append(True, np.maximum.accumulate(next_positions) <= positions + 1)
    frontier = np.flatnonzero(is_start[:-1])
    while len(frontier):
        frontier = next_positions[frontier]
        frontier = frontier[~is_start[frontier]]
        is_start[frontier] = True
    return is_start[:-1]


def _split_at_offsets(text: str, starts: np.ndarray) -> pa.Array:
    data = np.frombuffer(text.encode(), np.uint8)
    char_byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    offsets = np.append(char_byte_offsets[starts], len(data))
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _build_vocabulary(
    surface_forms: pa.Array, form_types: np.ndarray, index: dict
) -> tuple:
    """Lowercase alphanumeric tokens, deduplicate the resulting words and look them up."""
    words = surface_forms.to_numpy(zero_copy_only=False)
    words[form_types == _LETTER] = [
        word.lower() for word in words[form_types == _LETTER]
    ]
    encoded_words = pa.array(words, pa.string()).dictionary_encode()
    form_to_word = encoded_words.indices.to_numpy()
    words = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    is_word = np.zeros(len(words), bool)
    is_word[form_to_word] = form_types != _OTHER
    entry_idx = np.where(is_word, index["words"].get_indexer(words), -1)
    vocabulary = {
        "word": words,
        "pos": np.where(is_word, index["pos"][entry_idx], PUNCTUATION_POS),
        "weight": index["weight"][entry_idx],
        "is_word": is_word,
        "is_stop": index["is_stop"][entry_idx],
    }
    return form_to_word, pd.DataFrame(vocabulary)
