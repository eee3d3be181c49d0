import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewloom.llm import queries
from reviewloom.llm.corpus import read_corpus
from reviewloom.llm.line_dedup import (
    RunLength,
    remove_repeated_lines,
    find_repeated_runs,
)
from tests.builders import collect_dicts, load, values
from tests.llm.samples import (
    SCHEMA,
    make_documents_df,
    make_documents,
    edge_case_documents,
    random_text,
)


def brute_force_line_dedup(texts: list[str], min_run: RunLength) -> list[str]:
    """Track every run of lines and remove repeated runs that meet the minimum length."""
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [
            (n, line.strip(" \t\r"))
            for n, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                line_numbers, run = zip(*non_blank[start:end])
                if run in seen and (
                    len(run) >= min_run.lines or sum(map(len, run)) >= min_run.chars
                ):
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(run)
        results.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed)
        )
    return results


def test_removes_repeated_runs_and_preserves_edge_case_rows(spark):
    passage = random_text(50, 60)
    cases = [
        ("a\nx\ny\nb\nx\nz\nc", "a\nx\ny\nb\nx\nz\nc"),
        ("a\nb\nc\nd", "a\nb\nc\nd"),
        (
            "new\n a\r\n\nb\nc\nd\nend",
            "new\nend",
        ),  # each line first occurred in a different run
        ("a\nb\nshort", "a\nb\nshort"),
        ("ha\n" * 9 + "ha", "ha"),
        (f"one\n{passage}", f"one\n{passage}"),
        (f"two\n{passage}\n", "two\n"),
        ("a\nb\nc\nd", ""),
    ]
    rows = make_documents(text for text, _ in cases) + edge_case_documents()
    result = collect_dicts(
        remove_repeated_lines(
            make_documents_df(spark, rows, clashing=True), RunLength(3, 200)
        )
    )
    expected = [*enumerate(text for _, text in cases)]
    expected += [(row["doc_id"], row["text"]) for row in edge_case_documents()]
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(expected)
    assert [row["removed_lines"] for row in result if row["doc_id"] == 2] == [
        [1, 2, 3, 4, 5]
    ]
    assert {(row["document"], row["removed"], row["a.b`c"]) for row in result} == {
        ("mine",) * 3
    }


def test_keeps_only_first_occurrence_of_each_line_by_default(spark):
    cases = [
        ("Home\nfirst\n\nShare this page", "Home\nfirst\n\nShare this page"),
        (" Home\r\nsecond\n\nShare this page\nend", "second\n\nend"),
        ("x\nthird\nx", "x\nthird"),
        ("Home\nx", ""),
    ]
    rows = make_documents(text for text, _ in cases) + edge_case_documents()
    result = remove_repeated_lines(make_documents_df(spark, rows, clashing=True))
    expected = [*enumerate(text for _, text in cases)]
    expected += [(row["doc_id"], row["text"]) for row in edge_case_documents()]
    assert Counter(values(result, "doc_id", "text")) == Counter(expected)


def test_matches_passage_as_single_run_by_default(spark):
    texts = ["a\nb\nc\nHome", "new\na\nb\nc\nend\nHome"]
    spans = values(
        find_repeated_runs(make_documents_df(spark, make_documents(texts))),
        "first_line",
        "last_line",
    )
    assert spans == [(1, 3), (5, 5)]


def test_query_requires_fingerprints_except_for_short_lines(
    spark, tmp_path, no_fingerprints
):
    passage = random_text(50, 60)
    rows = make_documents([f"Home\none\n{passage}", f"Home\ntwo\n{passage}"])
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), tmp_path / "documents.parquet")

    def get_second_text() -> str:
        return dict(
            values(queries.deduplicated_lines(spark, str(tmp_path)), "doc_id", "text")
        )[1]

    assert get_second_text() == "two"
    with no_fingerprints():
        assert get_second_text() == f"two\n{passage}"


def test_mixed_long_short_and_blank_lines_match_brute_force(spark):
    rng = random.Random(11)
    lines = [
        letter * length for letter in "abc" for length in (1, 2, 99, 100, 199, 200, 201)
    ]
    line_pool = rng.choices(lines + [""] * 8, k=400)
    starts_by_doc = [rng.sample(range(len(line_pool)), 3) for _ in range(300)]
    runs_by_doc = [
        [line_pool[start : start + rng.randint(1, 5)] for start in starts]
        for starts in starts_by_doc
    ]
    texts = ["\n".join(line for run in runs for line in run) for runs in runs_by_doc]
    result = remove_repeated_lines(make_documents_df(spark, make_documents(texts)))
    assert values(result, "doc_id", "text") == [
        *enumerate(brute_force_line_dedup(texts, RunLength()))
    ]


@pytest.mark.parametrize("least", [RunLength(1), RunLength(2, 99), RunLength(4, 14)])
def test_low_cardinality_lines_match_brute_force(spark, least):
    rng = random.Random(7)
    lines = [*"abcdefg", "", " a", "long line", "a much longer line"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(300)]
    result = remove_repeated_lines(
        make_documents_df(spark, make_documents(texts)), least
    )
    assert values(result, "doc_id", "text") == [
        *enumerate(brute_force_line_dedup(texts, least))
    ]


def test_query_matches_brute_force(spark, data_dir):
    rows = sorted((row["doc_id"], row["text"]) for row in load(data_dir, "documents"))
    ids, texts = zip(*rows)
    expected = [*zip(ids, brute_force_line_dedup(texts, RunLength()))]
    assert (
        values(queries.deduplicated_lines(spark, data_dir), "doc_id", "text")
        == expected
        != rows
    )
    min_run = RunLength(3, 200)
    result = remove_repeated_lines(read_corpus(spark, data_dir), min_run)
    assert values(result, "doc_id", "text") == [
        *zip(ids, brute_force_line_dedup(texts, min_run))
    ]
