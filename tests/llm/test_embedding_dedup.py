import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reviewloom.llm import sign_sketch
from reviewloom.llm.embedding_dedup import (
    SIMILARITY_THRESHOLD,
    group_similar_embeddings,
    prefilter_tile_assignments,
)
from reviewloom.llm.embedding_recall import measure_recall
from reviewloom.llm.permutation_index import PermutationIndex
from reviewloom.session import materialize
from tests.builders import values
from tests.llm.samples import connected_components

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, vectors, labels, ids=None):
    columns = {
        "vec_id": pa.array(ids or range(len(vectors)), pa.int64()),
        "embedding": pa.array([*vectors], pa.list_(pa.float32())),
        "label": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors: np.ndarray, cosine) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    normalized = units(vectors.astype(float))
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    roots = connected_components(
        len(normalized), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, root, root == n) for n, root in enumerate(roots)
    ]


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(1)
    originals = units(rng.standard_normal((1500, 64)))
    above = random_vectors_at_cosine(rng, originals, 0.9301)
    below = random_vectors_at_cosine(rng, originals, 0.9299)
    vectors = np.vstack([originals, above, below]).astype(np.float32)
    labels = np.zeros(4500, int)
    actual = np.array(
        values(group_similar_embeddings(table(spark, vectors, labels)), *RESULT_COLUMNS)
    )[:, 1]
    expected = np.array(brute_force_dedup(vectors, labels))[:, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 2900


@pytest.mark.parametrize("rows", [4_500, 15_000])
def test_recall_does_not_degrade_as_loose_cluster_grows(spark, rows):
    rng = np.random.default_rng(6)
    vectors = units(rng.standard_normal((rows, 64)))
    vectors[: rows // 3] = random_vectors_at_cosine(
        rng, vectors[[0] * (rows // 3)], 0.94
    )
    vectors = vectors.astype(np.float32)
    actual = np.array(
        values(
            group_similar_embeddings(table(spark, vectors, [0] * rows)), *RESULT_COLUMNS
        )
    )[:, 1]
    normalized = units(vectors.astype(float))
    expected = np.hstack(
        [
            (batch @ normalized.T >= SIMILARITY_THRESHOLD).sum(axis=1) - 1
            for batch in np.split(normalized, 30)
        ]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 1000


def test_dense_clusters_too_close_for_separate_pivots_get_separate_cores(spark):
    rng = np.random.default_rng(7)
    centres = random_vectors_at_cosine(rng, np.eye(64)[[0] * 3], 0.9)
    vectors = random_vectors_at_cosine(rng, centres[np.arange(600) % 3], 0.999).astype(
        np.float32
    )
    vectors_df = table(spark, vectors, [0] * 600).toDF("node", "vector", "space")
    indexed_df = (
        PermutationIndex()
        .describe(vectors_df, SIMILARITY_THRESHOLD)
        .filter("core IS NOT NULL")
    )
    assert [*Counter(values(indexed_df, "core")).values()] == [200] * 3


def test_clusters_duplicates_and_chains_match_brute_force_with_small_blocks(spark):
    rng = np.random.default_rng(2)
    isolated = units(rng.standard_normal((200, 32)))
    cluster = random_vectors_at_cosine(
        rng, isolated[[0] * 400], rng.uniform(0.997, 1, (400, 1))
    )
    border = random_vectors_at_cosine(
        rng, isolated[[0] * 60], rng.uniform(0.9, 0.99, (60, 1))
    )
    angles = np.arange(8)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = np.vstack(
        [
            isolated,
            cluster,
            border,
            chain,
            cluster[:9],
            border[[1] * 30],
            3 * isolated[:5],
        ]
    )
    vectors, labels = vectors.astype(np.float32), (
        np.arange(len(vectors)) % 10 == 9
    ).astype(int)
    index = PermutationIndex(nearest=12, block_size=32)
    result = group_similar_embeddings(table(spark, vectors, labels), index=index)
    assert values(result, *RESULT_COLUMNS) == brute_force_dedup(vectors, labels)


def test_prefilter_assigns_vectors_only_to_tiles_with_a_near_duplicate(spark):
    rng = np.random.default_rng(3)
    originals = units(rng.standard_normal((1000, 64)))
    vectors = np.vstack(
        [originals, random_vectors_at_cosine(rng, originals[:100], 0.95)]
    ).astype(np.float32)
    vectors_df = table(spark, vectors, [0] * 1100).toDF("node", "vector", "space")
    index = PermutationIndex()
    indexed_df = materialize(index.describe(vectors_df, SIMILARITY_THRESHOLD))
    assigned_nodes = values(
        prefilter_tile_assignments(indexed_df, index, SIMILARITY_THRESHOLD), "node"
    )
    assert assigned_nodes == [*range(100), *range(1000, 1100)]


def test_sketches_keep_pairs_at_threshold_and_reject_unrelated_pairs():
    rng = np.random.default_rng(4)
    pair_ids = np.arange(20_000)
    originals = units(rng.standard_normal((len(pair_ids), 48)))
    vectors = np.vstack(
        [
            originals,
            *(
                random_vectors_at_cosine(rng, originals, cosine)
                for cosine in (SIMILARITY_THRESHOLD, 0.4)
            ),
        ]
    )
    sign_bits = sign_sketch.compute_sketches(
        vectors, sign_sketch.generate_hyperplanes(48, seed=0)
    )
    sketches = pa.array([row.tobytes() for row in sign_bits])
    near = sign_sketch.hamming_distances(sketches, pair_ids, pair_ids + len(pair_ids))
    far = sign_sketch.hamming_distances(
        sketches, pair_ids, pair_ids + 2 * len(pair_ids)
    )
    assert (
        near.max()
        <= sign_sketch.most_differing_bits(SIMILARITY_THRESHOLD)
        < np.quantile(far, 0.001)
    )
    assert [*map(sign_sketch.most_differing_bits, (1, -1))] == [
        0,
        sign_sketch.SKETCH_BITS,
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1, 0], None),
        (21, [1, 0], None),
        (22, [1, 0], 2),
        (23, [1, 0, 0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1, 0], 1),
        (30, [1, 0], 1),
        (None, [3e38, 1], 1),
        (31, [1e-40, 0], 1),
    ]
    linked = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (None, 3, 30, False),
        (31, 3, 30, False),
    ]
    ids, vectors, labels = zip(*rows)
    conflicting_columns = dict.fromkeys(
        ("node", "vector", "space", "n_links", "kept"), lit("mine")
    )
    embeddings = table(spark, vectors, labels, ids).withColumns(conflicting_columns)
    result = group_similar_embeddings(embeddings)
    assert Counter(values(result, *RESULT_COLUMNS)) == Counter(singletons + linked)
    assert measure_recall(embeddings, result) == (3, 3, 3)
    assert measure_recall(embeddings.limit(0), result.limit(0)).share == 1


def test_measured_recall_reflects_links_missed_by_weak_index(spark):
    rng = np.random.default_rng(5)
    originals = units(rng.standard_normal((300, 64)))
    vectors = np.vstack(
        [originals, random_vectors_at_cosine(rng, originals, 0.94)]
    ).astype(np.float32)
    labels = np.arange(600) % 3
    embeddings = table(spark, vectors, labels)
    groups = group_similar_embeddings(
        embeddings, index=PermutationIndex(nearest=1, min_shared=1)
    )
    true_links = sum(row[1] for row in brute_force_dedup(vectors, labels))
    recall = measure_recall(embeddings, groups)
    assert (
        recall == (600, true_links, sum(values(groups, "n_links")))
        and recall.share < 0.9
    )
    sampled = measure_recall(embeddings, groups, max_probes=200)
    assert sampled.probes == 200 and abs(sampled.share - recall.share) < 0.1
