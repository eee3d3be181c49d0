import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

import corpus_pipeline
from reviewloom.llm import queries
from reviewloom.llm.corpus import TABLE_COLUMNS
from reviewloom.session import materialize_as_parquet
from reviewloom.sources.tables import table_path
from tests.builders import collect_dicts, load, values
from tests.llm.samples import (
    document,
    make_documents_df,
    make_documents,
    edge_case_documents,
    random_text,
)


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    near_duplicates = [
        document(8000, random_text(8, 300)),
        document(8001, random_text(8, 300).upper()),
    ]
    rows = load(data_dir, "documents") + edge_case_documents() + near_duplicates
    docs = make_documents_df(spark, rows, clashing=True)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
        results.append(collect_dicts(docs))
    filtered, line_deduped, doc_deduped, mixed, packed = results
    assert all(
        tuple(result[0]) == TABLE_COLUMNS["documents"] for result in results[:-1]
    )

    dropped = ids(rows) - ids(filtered)
    confusion_matrix = Counter(
        (row["toxic"], row["doc_id"] in dropped) for row in load(data_dir, "labels")
    )
    assert (
        confusion_matrix[1, True] > 2 * confusion_matrix[1, False]
        and confusion_matrix[0, True] <= 2
    )
    assert not ids(line_deduped) - ids(filtered) and len(line_deduped) < len(filtered)
    assert all(
        row["n_chars"] == len(row["text"])
        for row in line_deduped
        if row["text"] is not None
    )
    assert (
        8001 in ids(line_deduped)
        and 8001 not in ids(doc_deduped)
        and 8000 in ids(doc_deduped)
    )
    assert len({row["text"] for row in doc_deduped}) == len(doc_deduped)
    copies = Counter(row["text"] for row in mixed)
    assert (
        copies.keys() < {row["text"] for row in doc_deduped}
        and 2 <= max(copies.values()) <= 3
    )
    assert ids([row for row in packed if row["piece"] == 0]) == ids(mixed)


def test_removes_duplicate_passages_by_fingerprint(spark, tmp_path, no_fingerprints):
    passage = random_text(50, 60)
    first_text = f"Home\n{passage}"
    docs = make_documents_df(spark, make_documents([first_text, passage, "Home\nnews"]))

    def run_line_dedup() -> list[tuple]:
        result = corpus_pipeline.cut_repeated_lines(spark, docs, str(tmp_path))
        return values(result, "doc_id", "text")

    assert run_line_dedup() == [(0, first_text), (2, "news")]
    with no_fingerprints():
        assert run_line_dedup() == [(0, first_text), (1, passage), (2, "news")]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    started_stages = []

    def make_offset_stage(name: str, offset: int):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            should_fail = started_stages == ["first", "second"]
            increment = (
                raise_error(lit("stopped midway")).cast("long")
                if should_fail
                else offset
            )
            return docs.withColumn("doc_id", col("doc_id") + increment)

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_offset_stage("first", 1), make_offset_stage("second", 10)],
    )
    with pytest.raises(Exception, match="stopped midway"):
        corpus_pipeline.resume(spark, data_dir, str(tmp_path))
    expected = Counter(row["doc_id"] + 11 for row in load(data_dir, "documents"))
    for _ in range(2):
        assert (
            ids(collect_dicts(corpus_pipeline.resume(spark, data_dir, str(tmp_path))))
            == expected
        )
    assert started_stages == ["first", "second", "second"]


@pytest.fixture(scope="module")
def empty_tables(data_dir, tmp_path_factory):
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    for table in TABLE_COLUMNS:
        pq.write_table(
            pq.read_table(table_path(data_dir, table))[:0], table_path(empty_dir, table)
        )
    return empty_dir


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.deduplicated_lines,
        queries.simhash_duplicates,
        queries.packed_pieces,
        queries.embedding_duplicates,
        queries.source_mix,
        queries.balanced_shards,
        queries.toxicity_scores,
        queries.licence_report,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_tables, query):
    assert collect_dicts(query(spark, empty_tables)) == []


@pytest.mark.parametrize("query", [queries.source_mix, queries.licence_report])
def test_mixing_and_licence_plans_avoid_python_udfs_and_cross_joins(
    spark, data_dir, capsys, query
):
    query(spark, data_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
