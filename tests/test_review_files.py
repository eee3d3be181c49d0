"""Tests for reading uploaded CSV files with different encodings, layouts and sizes."""

import csv
import io
import random

import pytest

from reviewloom.jobs.ingest import read_files
from reviewloom.plans import ingest
from reviewloom.schemas import HEADER_NAMES, REQUIRED_FIELDS, REVIEW_FIELDS
from reviewloom.sources.review_files import ReviewFiles, failure
from reviewloom.sources.uploaded_files import (
    spool_and_list_files,
    list_files,
    spool_uploads,
)
from tests import brute_force
from tests.builders import (
    HEADER,
    collect_dicts,
    hours_from_now,
    load,
    make_upload_file,
    values,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
EDGE_CASE_CSV = (
    "book_id,book_title,comment_id,content,extra\r\n"
    '007,山路,c1,"他说""很好"", 真的。\r\n\r\n第二行。",x\r\n'
    "\r\n"
    '007,山路（新版）,c2," ",x,surplus\r\n'
    '12,河流,c3,"",x\r\n'
    "30,back\\slash,c4,lone\rreturn\r\n"
    '""\r\n'
    " \r\n"
    ",,,,"
)


def _make_large_csv(encoding: str) -> bytes:
    rng, buffer = random.Random(3), io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(["content", "comment_id", "备注", "book_title", "book_id"])
    for i in range(300):
        size = 2000 if i == 100 else rng.randrange(30)
        alphabet = 'ab,"\n' if i < 50 else '故事𠮷,"\n'
        writer.writerow(["".join(rng.choices(alphabet, k=size)), i, "", "t", "b"])
    return ("\n" * 700 + buffer.getvalue()).encode(encoding)


# The undecodable bodies and the stray quote are synthetic corruptions, added deliberately.
EDGE_CASE_FILES = [
    make_upload_file(1, EDGE_CASE_CSV),
    make_upload_file(
        2, EDGE_CASE_CSV.encode("utf-8-sig"), "_hidden *?[x]{y}%41+:/.csv"
    ),
    make_upload_file(3, EDGE_CASE_CSV.encode("gb18030"), "很长的名字" * 40 + ".csv"),
    make_upload_file(
        -4, EDGE_CASE_CSV.encode("utf-16"), "", at=hours_from_now(-600_000)
    ),
    make_upload_file(5, b""),
    make_upload_file(6, HEADER, "a.csv.gz"),
    make_upload_file(7, '\n\n"content",Book_Id,book_title ,comment_id\n1,2,3,4\n'),
    make_upload_file(8, _make_large_csv("utf-8")),
    make_upload_file(9, _make_large_csv("gb18030")),
    make_upload_file(10, _make_large_csv("utf-8") + b"\xff"),
    make_upload_file(
        11, _make_large_csv("utf-8").replace(b",t,b\r\n", b',5" disk,b\r\n', 1)
    ),
]


def _expected_records(files: list[dict]) -> list[tuple]:
    return sorted(
        (file["file_id"], seq, *record.values())
        for file in map(brute_force.read_file, files)
        if set(REQUIRED_FIELDS) <= set(file["header"])
        for seq, record in enumerate(file["records"], 1)
    )


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("uploads") / "with space")
    spool_uploads(table("upload_files", *EDGE_CASE_FILES), path)
    return path


@pytest.mark.parametrize("piece_bytes", [None, 1 << 20, 257, 64])
def test_results_are_independent_of_split_size(
    spark, table, folder, settings, piece_bytes
):
    if piece_bytes is None:
        files = ReviewFiles(
            spool_and_list_files(table("upload_files", *EDGE_CASE_FILES))
        )
    else:
        settings({MAX_PARTITION_BYTES_KEY: piece_bytes})
        files = ReviewFiles(list_files(spark, folder))
    metadata_columns = ("file_id", "filename", "upload_time", "encoding", "header")
    assert values(
        files.manifest(), *metadata_columns, "record_count", "size_bytes"
    ) == sorted(
        (
            *(file[name] for name in metadata_columns),
            len(file["records"]),
            len(file["body"]),
        )
        for file in map(brute_force.read_file, EDGE_CASE_FILES)
    )
    records_df = files.records(failure(any_name=True).isNull())
    assert values(records_df, "file_id", "seq", *REVIEW_FIELDS) == _expected_records(
        EDGE_CASE_FILES
    )


def test_random_csv_files_round_trip(spark, table, settings, tmp_path):
    settings({MAX_PARTITION_BYTES_KEY: 37})
    rng, files, expected = random.Random(4), [], []
    alphabet = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "\0",
        "\x85",
        "故",
        "𠮷",
        "乗",
    ]
    for file_id in range(60):
        columns = rng.sample(HEADER_NAMES, len(HEADER_NAMES))
        columns = [
            name for name in columns if name in REQUIRED_FIELDS or rng.random() < 0.5
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.DictWriter(buffer, columns, quoting=quoting)
        writer.writeheader()
        for seq in range(1, rng.randrange(12)):
            record = {
                name: "".join(rng.choices(alphabet, k=rng.randrange(6)))
                for name in columns
            }
            writer.writerow(record)
            expected.append(
                (file_id, seq, *(record.get(name) or None for name in HEADER_NAMES))
            )
        encoding = rng.choice(["utf-8", "utf-8-sig", "gb18030"])
        files.append(make_upload_file(file_id, buffer.getvalue().encode(encoding)))

    spool_uploads(table("upload_files", *files), str(tmp_path))
    records_df = ReviewFiles(list_files(spark, str(tmp_path))).records(
        failure().isNull()
    )
    assert values(records_df, "file_id", "seq", *REVIEW_FIELDS) == expected


def test_preserves_raw_field_values(store, tmp_path):
    (tmp_path / "one.csv").write_bytes(EDGE_CASE_CSV.encode())
    assert values(
        read_files(store, str(tmp_path / "one.csv")), "seq", "book_id", "content"
    ) == [
        (1, "007", '他说"很好", 真的。\r\n\r\n第二行。'),
        (2, "007", " "),
        (3, "12", None),
        (4, "30", "lone\rreturn"),
        (5, None, None),
        (6, " ", None),
        (7, None, None),
    ]


def test_rejected_files_are_reported_with_error_messages(store, folder):
    read_files(store, folder)
    assert values(store.read("refused_files"), "file_id", "error_message") == [
        (-4, "the file is neither UTF-8 nor GB18030"),
        (5, "missing required columns: book_id, book_title, comment_id, content"),
        (7, "missing required columns: book_id, book_title"),
        (10, "the file is neither UTF-8 nor GB18030"),
    ]


def test_upload_ids_sort_by_time_and_then_file_id(spark, folder):
    sorted_file_ids = [
        row[1] for row in values(list_files(spark, folder), "upload_id", "file_id")
    ]
    assert sorted_file_ids == [
        file["file_id"] for file in brute_force.read_in_upload_order(EDGE_CASE_FILES)
    ]


def test_read_review_files_matches_reference_parser(spark, data_dir):
    records_df = ingest.read_review_files(spark, data_dir)
    assert values(records_df, *records_df.columns) == _expected_records(
        load(data_dir, "upload_files")
    )


def test_record_counts_and_header_checks_match_reference_parser(spark, data_dir):
    files = {
        f["file_id"]: brute_force.read_file(f) for f in load(data_dir, "upload_files")
    }
    counts_df = ingest.count_file_records(spark, data_dir)
    assert values(counts_df, *counts_df.columns) == sorted(
        (file_id, f["encoding"], len(f["records"]), len(f["body"]))
        for file_id, f in files.items()
    )
    checks = collect_dicts(ingest.check_file_headers(spark, data_dir))
    assert len(checks) == len(files)
    for check in checks:
        header = files[check["file_id"]]["header"]
        missing = [name for name in HEADER_NAMES if name not in header]
        assert check["missing_required"] == [
            name for name in missing if name in REQUIRED_FIELDS
        ]
        assert check["missing_optional"] == [
            name for name in missing if name not in REQUIRED_FIELDS
        ]
        assert check["extra_columns"] == [
            name for name in header if name not in HEADER_NAMES
        ]
        assert check["conforms"] == (not check["missing_required"])


def test_file_with_stray_quote_is_still_splittable(spark, settings, tmp_path):
    settings({MAX_PARTITION_BYTES_KEY: 257})
    (tmp_path / "stray [1].csv").write_bytes(EDGE_CASE_FILES[-1]["body"])
    files = ReviewFiles(list_files(spark, str(tmp_path)))
    assert files._splits.count() > 40 and values(files.manifest(), "record_count") == [
        300
    ]


def test_unreadable_files_are_reported_without_blocking_others(spark, tmp_path):
    # The .gz file is deliberately left uncompressed to simulate a corrupt file.
    for name in ("good.csv", "gone.csv", "_skipped.csv", "corrupt.gz", "_SUCCESS"):
        (tmp_path / name).write_text(HEADER + "1,2,3,4")
    listing = list_files(spark, str(tmp_path))
    (tmp_path / "gone.csv").unlink()
    manifest_df = (
        ReviewFiles(listing).manifest().withColumn("failure", failure(any_name=True))
    )
    assert values(manifest_df, "filename", "failure", "record_count") == [
        ("_skipped.csv", "unreadable", 0),
        ("corrupt.gz", "unreadable", 0),
        ("gone.csv", "unreadable", 0),
        ("good.csv", None, 1),
    ]
