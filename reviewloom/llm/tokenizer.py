"""Encode text as token ids using a tokenizer file in the `tokenizers` JSON format."""

import json
import os
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex for byte-level BPE. The atomic group only avoids backtracking.
_PRETOKENIZER_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Bytes that a byte-level vocabulary stores unchanged. The rest map to code points from U+0100.
_PRINTABLE_BYTES = frozenset((*range(33, 127), *range(161, 173), *range(174, 256)))


def read_tokenizer_definition(path: str | None = None) -> str:
    """Return a tokenizer file's JSON, with truncation and padding disabled.

    `path` defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def build_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Build a function that encodes text as `tokenizers` does, without adding special tokens.

    Plain byte-level BPE vocabularies use `tiktoken`, which produces the same ids about 8x faster.
    Rare texts that exceed the limits of its regex engine fall back to `tokenizers`.
    """
    get_tokenizer = cache(lambda: Tokenizer.from_str(definition))
    tiktoken_encoding = _build_tiktoken_encoding(json.loads(definition))

    def encode_with_tokenizers(text: str) -> np.ndarray:
        return np.array(
            get_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
        )

    def encode_with_tiktoken(text: str) -> np.ndarray:
        try:
            return tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return encode_with_tokenizers(text)

    return encode_with_tiktoken if tiktoken_encoding else encode_with_tokenizers


def _build_tiktoken_encoding(spec: dict) -> tiktoken.Encoding | None:
    if not _is_plain_byte_level_bpe(spec):
        return None
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    codepoint_to_byte = dict(enumerate(non_printable_bytes, start=256))
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _is_plain_byte_level_bpe(spec: dict) -> bool:
    """Check that text is split only by `_PRETOKENIZER_PATTERN` and merges follow token id order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        return False
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer["add_prefix_space"],
        *(
            model[name]
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("lstrip", "rstrip")
        ),
        *(
            token["single_word"] or not token["special"]
            for token in spec["added_tokens"]
        ),
    ]
    merged_ids = [
        model["vocab"].get(left + right, -1) for left, right in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == sorted(set(merged_ids))
