from collections import Counter
from itertools import combinations
from math import comb

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reviewloom.llm.order_minhash import OrderMinHash
from tests.builders import values
from tests.llm.samples import make_documents_df, edge_case_documents, random_text


def index_kmers(text: str, k: int) -> dict[tuple[str, int], int]:
    padded, occurrences, positions = (
        f"{'#' * (k - 1)}{text}{'#' * (k - 1)}",
        Counter(),
        {},
    )
    for position in range(len(text) + k - 1):
        kmer = padded[position : position + k]
        positions[kmer, occurrences[kmer]] = position
        occurrences[kmer] += 1
    return positions


def collision_probability(left: str, right: str, k: int) -> float:
    """Return the fraction of occurrence-indexed k-mer pairs in the same order in both texts."""
    a, b = index_kmers(left, k), index_kmers(right, k)
    concordant = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return concordant / comb(len(a | b), 2)


def test_similarity_estimates_collision_probability(spark):
    text = random_text(1, 120)
    blocks = [text[start : start + 80] for start in range(0, len(text), 80)]
    variants = [
        text,
        text[:200] + "!" + text[200:],
        text[:440] + random_text(2, 40),
        "".join(reversed(blocks)),
        text + text,
        random_text(3, 120),
    ]
    minhash = OrderMinHash(entries=2048)
    pairs = spark.createDataFrame(
        pa.table({"left": [text] * len(variants), "right": variants})
    )
    with_signatures = pairs.withColumns(
        {"a": minhash.signature("left"), "b": minhash.signature("right")}
    )
    similarities = dict(
        values(
            with_signatures.withColumn("like", minhash.likeness("a", "b")),
            "right",
            "like",
        )
    )
    for variant in variants:
        assert similarities[variant] == pytest.approx(
            collision_probability(text, variant, 8), abs=0.04
        )
    assert (
        similarities[text] == 1
        and similarities[variants[3]] < 0.2
        and similarities[variants[4]] < 0.3
    )


def test_edge_case_signatures_are_full_length_and_depend_only_on_text(spark):
    rows = edge_case_documents() * 2
    documents = make_documents_df(spark, rows, clashing=True).repartition(5)
    with_signatures = documents.withColumn(
        "signature", OrderMinHash().signature("text")
    )
    result = values(with_signatures, "text", "signature")
    assert len(result) == len(rows) and {len(signature) for _, signature in result} == {
        256
    }
    texts, signatures = zip(*{(text or "", signature) for text, signature in result})
    assert len(texts) == len(set(texts)) == len(set(signatures))


def test_compares_candidate_pairs_by_fingerprint(spark):
    minhash = OrderMinHash()
    fingerprints = minhash.fingerprints(
        make_documents_df(spark, edge_case_documents(), clashing=True)
    )
    assert fingerprints.count() == len(edge_case_documents())
    expected = [(9001, 9002, 1), (9001, 9002, 1), (9004, 9004, 1), (9004, 9003, 0)]
    expected += [(9001, 5, None), (None, 9001, None)]
    ids, other_ids, _ = zip(*expected)
    pairs = spark.createDataFrame(pa.table({"doc_id": ids, "other_id": other_ids}))
    result = minhash.compare(pairs.withColumn("other", lit("mine")), fingerprints)
    actual = values(result, "doc_id", "other_id", "likeness", "other")
    assert Counter(actual) == Counter((*row, "mine") for row in expected)
    assert values(minhash.compare(pairs, fingerprints.limit(0)), "likeness") == [
        None
    ] * len(ids)
