"""Tokenize a text column and compute text features using a lexicon and a stop word list."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    try_validate_utf8,
)

from reviewloom.functions.measures import TextFeature
from reviewloom.functions.segmentation import UNKNOWN_POS, build_index, segment
from reviewloom.functions.text import strip

MAX_DICTIONARY_BYTES = 256 << 20
BATCH_BYTES = 1 << 20

_ENTRY_FIELDS = ("word", "pos", "weight", "in_lexicon", "is_stop")
_ENTRY_BYTES = 24

logger = logging.getLogger(__name__)


def parse_stop_words(lines: DataFrame) -> DataFrame:
    """Parse a single-column DataFrame of stop list lines into distinct, non-empty `word` values."""
    words = lines.select(strip(lines.columns[0]).alias("word"))
    return words.where(col("word") != "").distinct()


class Dictionary:
    """Tokenizes text using a `(word, pos, weight)` lexicon and the lines of a stop word list.

    The dictionary's size is independent of the review volume, so it is broadcast once, and scanning
    is a map-only operation that also works on streaming DataFrames. Raises `ValueError` if the
    dictionary exceeds `max_bytes`.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        stop_lines: DataFrame | None = None,
        max_bytes: int = MAX_DICTIONARY_BYTES,
    ):
        entries = _build_entries(lexicon, stop_lines)
        entry_bytes = _ENTRY_BYTES + octet_length("word") + octet_length("pos")
        total_bytes = entries.agg(F.sum(entry_bytes)).first()[0] or 0
        if total_bytes > max_bytes:
            raise ValueError(
                f"The dictionary takes {total_bytes} bytes, but max_bytes is {max_bytes}"
            )
        self._shared = lexicon.sparkSession.sparkContext.broadcast(
            _build_lookup_index(entries.toArrow())
        )

    def scan(self, rows: DataFrame, text: str, **features: TextFeature) -> DataFrame:
        """Add one column per feature, all computed in a single pass over the text.

        Null or malformed Unicode text yields no tokens. If analysis fails for a row, all its
        features are null and other rows are unaffected.
        """
        fields = ",".join(
            f"{name}:{feature.data_type}" for name, feature in features.items()
        )
        broadcast_index = self._shared
        valid_text = coalesce(try_validate_utf8(text), lit(""))

        def compute_features(texts: pa.Array) -> pa.Array:
            results = [
                _analyze_batch_with_fallback(batch, broadcast_index.value, features)
                for batch in _iter_text_batches(texts)
            ]
            return pa.concat_arrays(results)

        # Mark the UDF nondeterministic so the optimizer does not duplicate it in filters on its result.
        udf = arrow_udf(compute_features, f"struct<{fields}>").asNondeterministic()
        passthrough_cols = [column for column in rows.columns if column not in features]
        return rows.withColumn("_scan", udf(valid_text)).select(
            *passthrough_cols, "_scan.*"
        )


def _build_entries(lexicon: DataFrame, stop_lines: DataFrame | None) -> DataFrame:
    """Return one row per lexicon entry and stop word. `_build_lookup_index` merges duplicates."""
    entries = lexicon.select(
        "word",
        coalesce("pos", lit(UNKNOWN_POS)),
        coalesce("weight", lit(0)).cast("long"),
        lit(True),
        lit(False),
    )
    if stop_lines is not None:
        word = strip(stop_lines.columns[0])
        entries = entries.union(
            stop_lines.select(word, lit(UNKNOWN_POS), lit(0), lit(False), lit(True))
        )
    return entries.toDF(*_ENTRY_FIELDS).where(col("word") != "")


def _build_lookup_index(rows: pa.Table) -> dict:
    entries = rows.to_pandas()
    entries["is_stop"] = entries.word.isin(entries.word[entries.is_stop])
    return build_index(
        entries.sort_values("in_lexicon").drop_duplicates("word", keep="last")
    )


def _analyze_batch(
    texts: list[str], index: dict, features: dict[str, TextFeature]
) -> pa.Array:
    tokens = segment(texts, index)
    columns = [feature.compute(tokens) for feature in features.values()]
    return pa.StructArray.from_arrays(columns, list(features))


def _analyze_batch_with_fallback(
    texts: list[str], index: dict, features: dict[str, TextFeature]
) -> pa.Array:
    try:
        return _analyze_batch(texts, index, features)
    except Exception:
        if len(texts) > 1:
            return pa.concat_arrays(
                [
                    _analyze_batch_with_fallback([text], index, features)
                    for text in texts
                ]
            )
        logger.exception("A text of %d characters could not be analysed", len(texts[0]))
        # Errors unrelated to the input text also occur on the empty string and propagate from here.
        return pa.nulls(1, _analyze_batch([""], index, features).type)


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Yield batches of whole texts totalling about `BATCH_BYTES` to bound intermediate array sizes."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // BATCH_BYTES
    for batch in np.split(
        texts.to_numpy(zero_copy_only=False), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        yield batch.tolist()
