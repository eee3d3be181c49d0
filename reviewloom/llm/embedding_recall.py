"""Measure the recall of the embedding index on the user's own vectors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, isnotnull, size, xxhash64

from reviewloom.llm.corpus import uniform
from reviewloom.llm.embedding_dedup import SIMILARITY_THRESHOLD, is_valid_embedding
from reviewloom.llm.permutation_index import l2_normalize
from reviewloom.session import repartition_if_needed

MAX_PROBES = 2_000

_BATCH_SIZE = 1_024


class Recall(NamedTuple):
    """Ground-truth and retrieved link counts for a sample of probe vectors."""

    probes: int
    true_links: int
    found_links: int

    @property
    def share(self) -> float:
        """The fraction of true links that were found, or 1.0 if there are no true links."""
        return self.found_links / self.true_links if self.true_links else 1.0


def measure_recall(
    embeddings_df: DataFrame,
    groups_df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    max_probes: int = MAX_PROBES,
    seed: int = 0,
) -> Recall:
    """Compare `group_similar_embeddings` output with a brute-force search on a random sample.

    At most `max_probes` vectors are collected and broadcast, then compared with every row, block by
    block, in a single scan. Rows with a null or duplicate id are never sampled as probes but can
    still match one. Rows that fail `is_valid_embedding` are excluded entirely.
    """
    space = xxhash64("label", size("embedding")).alias("space")
    vectors_df = embeddings_df.filter(is_valid_embedding()).select(
        "vec_id", space, "embedding"
    )
    probes = vectors_df.join(
        broadcast(_sample_probes(groups_df, max_probes, seed)), "vec_id"
    ).toArrow()
    spaces = probes["space"].to_numpy()
    probe_vectors = probes["embedding"].combine_chunks()
    broadcast_probes = embeddings_df.sparkSession.sparkContext.broadcast(
        {
            space: l2_normalize(probe_vectors.filter(spaces == space))
            for space in np.unique(spaces)
        }
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_count = sum(
            np.count_nonzero(
                unit_vectors @ broadcast_probes.value[space].T >= threshold
            )
            for batch in batches
            for space, unit_vectors in _iter_vector_blocks(
                batch, list(broadcast_probes.value)
            )
        )
        yield pa.record_batch([pa.array([link_count], pa.int64())], ["links"])

    counts_df = repartition_if_needed(vectors_df.drop("vec_id")).mapInArrow(
        count_links, "links long"
    )
    matches_including_self = counts_df.agg(F.sum("links")).first()[0] or 0
    return Recall(
        len(probes),
        matches_including_self - len(probes),
        sum(probes["n_links"].to_pylist()),
    )


def _sample_probes(groups_df: DataFrame, max_probes: int, seed: int) -> DataFrame:
    random_key = uniform(seed, "vec_id")
    sampled_df = groups_df.filter(
        isnotnull("vec_id") & (random_key * groups_df.count() < 2 * max_probes)
    )
    id_counts_df = sampled_df.groupBy("vec_id").agg(
        count("*").alias("rows"), F.max("n_links").alias("n_links")
    )
    return (
        id_counts_df.filter("rows = 1")
        .drop("rows")
        .orderBy(random_key)
        .limit(max_probes)
    )


def _iter_vector_blocks(
    batch: pa.RecordBatch, probe_spaces: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield blocks of the batch's L2-normalized vectors for each space in `probe_spaces`."""
    spaces = batch["space"].to_numpy()
    for space in np.intersect1d(spaces, np.array(probe_spaces, np.int64)):
        row_indices = np.flatnonzero(spaces == space)
        for start in range(0, len(row_indices), _BATCH_SIZE):
            yield space, l2_normalize(
                batch["embedding"].take(row_indices[start : start + _BATCH_SIZE])
            )
