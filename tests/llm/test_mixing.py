from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from reviewloom.llm import queries
from reviewloom.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    explode_copies,
)
from tests.builders import collect_dicts, load, values
from tests.llm.samples import document, make_documents_df, edge_case_documents


def words(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(result: list[dict], rows: list[dict]) -> None:
    sizes = defaultdict(list)
    sampled_sizes = Counter()
    for row in rows:
        sizes[row["source"]].append(words(row["text"]))
    targets = reference_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )
    assert Counter((r["doc_id"], r["size"]) for r in result) == Counter(
        (row["doc_id"], words(row["text"])) for row in rows
    )
    for row in result:
        assert row["source_size"] == sum(sizes[row["source"]])
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(row["copies"] - row["target"] / max(row["source_size"], 1)) < 1
        sampled_sizes[row["source"]] += row["copies"] * row["size"]
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(sizes[source]) / 2


def test_query_meets_all_source_targets(spark, data_dir):
    result = collect_dicts(queries.source_mix(spark, data_dir))
    assert_meets_targets(result, load(data_dir, "documents"))
    assert all(row["taken"] == row["size"] * row["copies"] for row in result)


def test_handles_edge_cases_and_capped_sources_regardless_of_partitioning(spark):
    rows = edge_case_documents() + [
        document(-1, None, "silent"),
        document(-2, "a b", "𠮷"),
    ]
    rows += [
        document(n, "w " * (n % 90), ("", "～", "b", "b", "b")[n % 5])
        for n in range(900)
    ]
    documents = make_documents_df(spark, rows, clashing=True)
    weights = assign_round_robin_weights(documents, (1, 2, 3))
    mixed = mix_sources(documents, weights)
    assert_meets_targets(collect_dicts(mixed), rows)
    repartitioned_result = explode_copies(
        mix_sources(documents.repartition(3, "text"), weights)
    )
    expected = [
        (doc_id, "mine")
        for doc_id, n in values(mixed, "doc_id", "copies")
        for _ in range(n)
    ]
    assert values(repartitioned_result, "doc_id", "draw") == expected


def test_sampling_follows_preference_and_excludes_unweighted_sources(spark):
    rows = [document(n, "w", "in") for n in range(8000)] + [
        document(-1, "w " * 2000, "out")
    ]
    weights = spark.sql("SELECT 'in' AS source, 7 AS weight")
    mixed = mix_sources(
        make_documents_df(spark, rows), weights, share=0.4, preference=col("doc_id") % 2
    )
    sample_counts = Counter(
        doc_id % 2 for doc_id in values(explode_copies(mixed), "doc_id")
    )
    assert sample_counts.total() == 4000 and sample_counts[1] == pytest.approx(
        0.625 * 4000, abs=80
    )
