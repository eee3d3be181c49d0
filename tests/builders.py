"""Test data builders. All books, reviews and users are fictional."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reviewloom.operators.dictionary import Dictionary
from reviewloom.schemas import schema_of
from reviewloom.sources.tables import table_path

NOW = datetime(2024, 7, 1, tzinfo=UTC)
HEADER = "book_id,book_title,comment_id,content\n"

LEXICON = [
    {"word": word, "pos": pos, "weight": weight}
    for word, pos, weight in [
        ("故事", "NN", None),
        ("故事书", "NN", None),
        ("事情", "NN", None),
        ("情节", "NN", None),
        ("节奏", "NN", None),
        ("结局", "NN", None),
        ("很", "AD", None),
        ("好", "VA", 2),
        ("好好", None, 1),
        ("慢", "VA", -3),
        ("卡拉OK", "NN", None),
        ("𠮷庐", "NR", None),
        ("café", "NN", 1),
        ("A版", "NN", 4),
    ]
]
STOP_LINES = [{"raw_line": line} for line in ["很\r", " 的\t", "", "的", "The"]]


class Stopped(Exception):
    """Stands for a job that was stopped midway."""


def hours_from_now(count: float) -> datetime:
    return NOW + timedelta(hours=count)


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema_of(table)))


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), schema_of(table))


def make_dictionary(spark: SparkSession, **options) -> Dictionary:
    lexicon_df = make_df(spark, "lexicon", LEXICON)
    stop_lines_df = make_df(spark, "stop_lines", STOP_LINES)
    return Dictionary(lexicon_df, stop_lines_df, **options)


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples of several, with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def book(
    entry_id: int, book_id: str | None, title: str | None = "书", **fields
) -> dict:
    return {"entry_id": entry_id, "book_id": book_id, "book_title": title} | fields


def make_comment(
    row_id: int, book_id: str, labels=(), sentiment: str = "正面", **fields
) -> dict:
    row = {
        "row_id": row_id,
        "book_id": book_id,
        "comment_id": f"c{row_id}",
        "ingested_at": NOW,
    }
    text_fields = {"content": f"text {row_id}", "summary": "", "sentiment": sentiment}
    return row | text_fields | {"keywords": labels, "labels": labels} | fields


def make_review(
    review_id: int, upload_id: str, book_id: str | None, title="书", **fields
) -> dict:
    row = {
        "review_id": review_id,
        "upload_id": upload_id,
        "upload_time": NOW,
        "book_id": book_id,
    }
    return (
        row | {"book_title": title, "comment_id": "c", "content": "故事很好"} | fields
    )


def make_request(request_id: int, route: str, **fields) -> dict:
    return {"request_id": request_id, "requested_at": NOW, "route": route} | fields


def make_log_entry(
    log_id: int, task_id: str, status: str, at: datetime = NOW, **fields
) -> dict:
    row = {"log_id": log_id, "task_id": task_id, "status": status, "user_id": "u"}
    task_fields = {
        "writing_type": "narrative",
        "tags": ["雨"],
        "created_at": hours_from_now(-9),
        "updated_at": at,
    }
    return row | task_fields | fields


def make_snapshot(
    snapshot_id: int, kind: str, scope_id: str, tag_names, created=-1, expires=1
) -> dict:
    tags = (
        None
        if tag_names is None
        else [{"name": name, "value": 1.0} for name in tag_names]
    )
    timestamps = {
        "created_at": hours_from_now(created),
        "expired_at": hours_from_now(expires),
        "last_updated": NOW,
    }
    return {
        "snapshot_id": snapshot_id,
        "kind": kind,
        "scope_id": scope_id,
        "tags": tags,
    } | timestamps


def make_upload_file(
    file_id: int, body: str | bytes, filename: str = "reviews.csv", at=NOW
) -> dict:
    body_bytes = body.encode() if isinstance(body, str) else body
    return {
        "file_id": file_id,
        "filename": filename,
        "upload_time": at,
        "body": body_bytes,
    }
