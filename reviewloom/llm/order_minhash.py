"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, sequence, size, substring, when

from reviewloom.llm.corpus import wrap_rows, readable, unwrap_rows
from reviewloom.operators.joins import skew_join
from reviewloom.session import materialize, repartition_if_needed

_ENTRY_DTYPE = np.dtype("<u4")
_PADDING_CODE_POINT = 0x110000  # pads both ends of a text; outside the Unicode range
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_RANK_BATCH_SIZE = 1 << 18

# The odd constants of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of `entries` hashes, each over `picks` k-mers of `k` code points.

    For each entry, a random permutation ranks all k-mers of a text, and the first `picks` are
    hashed in text order. Repeated k-mers are numbered by occurrence and ranked separately.
    Unlike plain MinHash, the signature therefore changes when passages are moved or repeated.
    """

    k: int = 8
    picks: int = 2
    entries: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.picks < self.k or self.entries < 1:
            raise ValueError(
                "A signature needs an entry, and from 1 to k - 1 picks for each"
            )

    def fingerprints(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and signature (as `fingerprint`), without deduplicating."""
        texts = repartition_if_needed(documents.select("doc_id", "text"))
        return texts.select("doc_id", self.signature("text").alias("fingerprint"))

    def compare(self, pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
        """Add `likeness`, the similarity of `doc_id` and `other_id`, without reading their texts.

        The similarity is null if either id is null or has no fingerprint. If an id has several
        fingerprints, the smallest is used. The pairs may be arbitrarily skewed toward one document.
        """
        signatures = materialize(
            fingerprints.groupBy("doc_id").agg(F.min("fingerprint"))
        )
        rows = wrap_rows(pairs, one=col("doc_id"), other=col("other_id"))
        for side in ("one", "other"):
            rows = skew_join(
                rows, signatures.toDF(side, f"{side}_signature"), side, "left"
            )
        left = col("one_signature")
        right = col("other_signature")
        has_signatures = left.isNotNull() & right.isNotNull()
        return unwrap_rows(
            rows, likeness=when(has_signatures, self.likeness(left, right))
        )

    def signature(self, text: Column | str) -> Column:
        """Compute the binary signature of a whole text, treating null as empty.

        Texts are padded at both ends, so empty and short texts also get full-length signatures.
        Equal texts have equal signatures, regardless of the other rows in the batch.
        """
        states = np.arange(
            1, self.entries + 1, dtype=np.uint64
        ) * _SPLITMIX_GAMMA + np.uint64(self.seed)
        multipliers = _splitmix64(states).astype(np.uint32) | 1

        @arrow_udf("binary")
        def compute_signatures(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._sign(text.as_py(), multipliers) for text in texts], pa.binary()
            )

        return compute_signatures(readable(text))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two signatures: the fraction of matching entries, 0 to 1."""
        width = _ENTRY_DTYPE.itemsize
        starts = sequence(lit(1), lit(self.entries * width), lit(width))
        matches = F.filter(
            starts,
            lambda pos: substring(left, pos, width) == substring(right, pos, width),
        )
        return size(matches) / self.entries

    def _sign(self, text: str, multipliers: np.ndarray) -> bytes:
        kmers = _hash_kmers(text, self.k)
        positions = np.arange(len(kmers), dtype=np.uint64)
        packed = np.sort(kmers | positions)  # groups equal k-mers, in text order
        kmers = packed & ~_LOW_32_BITS_MASK
        is_run_start = np.concatenate(([True], kmers[1:] != kmers[:-1]))
        occurrences = positions - np.maximum.accumulate(positions * is_run_start)
        occurrence_hashes = _splitmix64(kmers | occurrences).astype(np.uint32) | 1

        selected = packed[
            _bottom_k_per_permutation(occurrence_hashes, multipliers, self.picks)
        ]
        in_text_order = (
            np.sort(selected << 32 | selected >> 32, axis=1) & _LOW_32_BITS_MASK
        )
        entries = multipliers.astype(np.uint64)
        for column in in_text_order.T:
            entries = _splitmix64(entries * _SPLITMIX_GAMMA + column)
        return entries.astype(_ENTRY_DTYPE).tobytes()


def _hash_kmers(text: str, k: int) -> np.ndarray:
    """Hash each k-mer of the padded text into the upper 32 bits of a uint64."""
    code_points = np.full(len(text) + 2 * (k - 1), _PADDING_CODE_POINT, np.uint64)
    code_points[k - 1 : len(text) + k - 1] = np.frombuffer(
        text.encode("utf-32-le"), "<u4"
    )
    hashes = np.zeros(len(text) + k - 1, np.uint64)
    for offset in range(k):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _SPLITMIX_GAMMA
    return hashes & ~_LOW_32_BITS_MASK


def _bottom_k_per_permutation(
    items: np.ndarray, multipliers: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` smallest items under each permutation.

    Each odd multiplier defines a permutation of the 32-bit integers.
    """
    indices = np.empty((len(multipliers), k), np.intp)
    batch_size = max(1, _RANK_BATCH_SIZE // len(items))
    for start in range(0, len(multipliers), batch_size):
        ranks = multipliers[start : start + batch_size, None] * items
        for i in range(k):
            min_indices = indices[start : start + batch_size, i] = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), min_indices] = _LOW_32_BITS_MASK
    return indices


def _splitmix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ values >> 31
