"""The texts and the credential here are made up for the test."""

from collections import Counter
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewloom.llm import cli
from tests.llm.samples import make_documents, random_text

FOOTER = random_text(0, 60)
DOCUMENTS = make_documents(
    [
        f"{random_text(1, 40)}\n{FOOTER}",
        f"{random_text(1, 40)}\n{FOOTER}".upper(),
        f"token = Zx81Qw72Er63Ty54\n{FOOTER}",
        "Licensed under the Apache License, Version 2.0.",
    ]
)


@pytest.fixture
def saved(tmp_path):
    file_ids = count()

    def write_parquet(rows: list[dict]) -> str:
        path = str(tmp_path / f"{next(file_ids)}.parquet")
        pq.write_table(pa.Table.from_pylist(rows), path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, saved, tmp_path):
    def run_job(name: str, *options: str, rows: list[dict] = DOCUMENTS) -> list[dict]:
        cli.main([name, saved(rows), str(tmp_path / name), *options])
        result = pq.read_table(tmp_path / name)
        return result.sort_by(result.column_names[0]).to_pylist()

    return run_job


def test_removes_duplicate_lines_and_documents(run):
    assert [row["removed_lines"] for row in run("cut-lines")] == [[], [], [1], []]
    assert [row["doc_id"] for row in run("drop-copies", "--max-distance", "0")] == [
        0,
        2,
        3,
    ]


def test_scans_write_findings(run, saved):
    (finding,) = run("scan-secrets", "--owner", "lang")[2]["findings"]
    assert (finding["start"], finding["end"], finding["status"]) == (0, 24, "live")
    assert [row["licences"] for row in run("scan-licences")] == [
        [],
        [],
        [],
        ["Apache-2.0"],
    ]
    pairs_path = saved([{"doc_id": 2, "other_id": 2}])
    assert run("fingerprint", "--pairs", pairs_path) == [
        {"doc_id": 2, "other_id": 2, "likeness": 1}
    ]


def test_scores_toxicity_by_category(run, saved):
    rows = make_documents(random_text(n, 20) + " idiot" * (n % 2) for n in range(80))
    labels_path = saved([{"doc_id": n, "toxic": n % 2} for n in range(60)])
    for row in run("score-toxicity", labels_path, rows=rows):
        assert (
            round(row["toxic_score"]) == round(row["insult_score"]) == row["doc_id"] % 2
        )
        assert row["threat_score"] < 0.1


def test_groups_vectors_and_reports_recall(run, capsys):
    vectors = [[1.0, 0.0], [1.0, 0.01], [0.0, 1.0]]
    rows = [
        {"vec_id": n, "embedding": vector, "label": 0}
        for n, vector in enumerate(vectors)
    ]
    assert [row["component_id"] for row in run("group-vectors", rows=rows)] == [0, 0, 2]
    assert "Recall 1.000 on the 2 links of 3 vectors" in capsys.readouterr().out


def test_mixes_packs_and_shards_training_data(run, saved):
    mixed = run("mix", saved([{"source": "web", "weight": 1}]), "--share", "2")
    assert Counter(row["doc_id"] for row in mixed) == dict.fromkeys(range(4), 2)
    sequences = run("pack", "--capacity", "64")
    assert max(len(row["token_ids"]) for row in sequences) == 64 * 4
    assert {doc_id for row in sequences for doc_id in row["doc_ids"]} == {0, 1, 2, 3}
    sharded = run("shard", "2")
    assert [row["text"] for row in sharded] == [row["text"] for row in DOCUMENTS]
    assert {row["shard"] for row in sharded} == {0, 1}
