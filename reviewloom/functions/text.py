"""String expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    try_validate_utf8,
    upper,
)

FULL_STOP = "。"

# Every code point with the Unicode White_Space property.
_WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))


def strip(text: Column | str) -> Column:
    """Remove Unicode white space from both ends; `trim` alone only removes U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def is_filled(text: Column | str) -> Column:
    """True for text that is neither null nor empty."""
    return coalesce(octet_length(text) > 0, lit(False))


def is_valid_text(text: Column | str) -> Column:
    """True for text that can be analysed: filled, and well-formed Unicode."""
    return is_filled(try_validate_utf8(text))


def fold_case(text: Column | str) -> Column:
    """A form in which any two texts that match each other case-insensitively are equal."""
    return upper(lower(translate(text, "İ", "i")))


def ngrams(text: Column, n: int) -> Column:
    """Every run of `n` code points, in order. Unlike `substring` by position, this is linear."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))."), 1)


def distinct_substrings(text: Column, longest: int) -> Column:
    """The distinct substrings of up to `longest` code points."""
    return array_distinct(concat(*(ngrams(text, n) for n in range(1, longest + 1))))
