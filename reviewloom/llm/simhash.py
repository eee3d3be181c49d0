"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, to_json
from xxhash import xxh64_intdigest

from reviewloom.llm.components import with_component_minimum
from reviewloom.llm.corpus import wrap_rows, document_key, unwrap_rows
from reviewloom.llm.pivot_table import find_hamming_pairs
from reviewloom.operators.joins import skew_join
from reviewloom.operators.ranking import first_per_key
from reviewloom.session import materialize, repartition_if_needed

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint by strict bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_size` words forms a single shingle. Null text or text without words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(value.as_py() or b"", shingle_size) for value in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash_udf(text.cast("binary"))


def group_by_simhash(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and a `kept` flag for each row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`. Each
    connected component is identified by its smallest id, whose document is `kept`. Null ids sort
    last, so `component_id` is null only if every id in the component is. Rows with the same id and
    text get the same result.
    """
    fingerprints, representatives = _find_representatives(
        documents, shingle_size, max_distance
    )
    return skew_join(fingerprints, representatives, "node").select(
        "document.doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        (col("document") == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per `group_by_simhash` component: the one with the smallest id."""
    _, representatives = _find_representatives(documents, shingle_size, max_distance)
    tiebreaker = to_json(col("row").dropFields("text"))
    rows = first_per_key(
        wrap_rows(documents, leader=document_key()), ["leader"], [tiebreaker]
    )
    return unwrap_rows(
        rows.join(representatives.select("leader").distinct(), "leader", "left_semi")
    )


def _find_representatives(
    documents: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint, and each distinct fingerprint's representative.

    The representative is the first document in the connected component. Only distinct fingerprints
    are compared, so exact duplicates add no comparison cost.
    """
    fingerprint = simhash(col("text"), shingle_size)
    fingerprints = materialize(
        repartition_if_needed(documents).select(
            document_key().alias("document"), fingerprint.alias("node")
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("document").alias("leader"))
    )
    return fingerprints, with_component_minimum(
        nodes, find_hamming_pairs(nodes, max_distance), "leader"
    )


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
