import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from reviewloom.llm import queries
from reviewloom.llm.sharding import shard_documents, write_shards
from tests.builders import collect_dicts, load, values
from tests.llm.samples import (
    document,
    make_documents_df,
    make_documents,
    edge_case_documents,
    random_text,
)


def shard_sizes(rows: list[dict], size_fn) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == [*range(len(shard_rows))]
    return [sum(map(size_fn, shards[shard])) for shard in range(max(shards) + 1)]


def text_size(row: dict) -> int:
    return len((row["text"] or "").encode()) + 1


def test_written_shards_are_complete_and_balanced(spark, data_dir):
    result = collect_dicts(queries.balanced_shards(spark, data_dir))
    rows = load(data_dir, "documents")
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in result
    ) == sorted(
        (row["doc_id"], text_size(row), zlib.crc32(row["text"].encode()))
        for row in rows
    )
    sizes = shard_sizes(result, lambda row: row["size"])
    assert len(sizes) == 8 and max(sizes) / min(sizes) < 1.15


def test_splits_hot_key_and_colocates_small_groups(spark):
    texts = [random_text(n // 3, 5 + n // 3 % 40) for n in range(6000)] + [
        random_text(-1, 30)
    ] * 3000
    documents = make_documents_df(spark, make_documents(texts))
    sharded = shard_documents(documents, 7)
    result = collect_dicts(sharded)
    sizes = shard_sizes(result, text_size)
    assert len(sizes) == 7 and max(sizes) / min(sizes) < 1.15
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in result}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        texts[-1]
    ]
    columns = ("doc_id", "shard", "slot")
    assert values(shard_documents(documents.repartition(3), 7), *columns) == values(
        sharded, *columns
    )


def test_shards_are_ordered_and_balanced_with_skewed_key(spark):
    rows = [document(n, "x" * (1 + n**2 // 20_000), f"站{n:05d}") for n in range(3000)]
    result = collect_dicts(
        shard_documents(make_documents_df(spark, rows), 5, col("source")).orderBy(
            "shard", "slot"
        )
    )
    sizes = shard_sizes(result, text_size)
    assert [row["doc_id"] for row in result] == [*range(3000)] and max(sizes) / min(
        sizes
    ) < 1.02


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    sharded = shard_documents(
        make_documents_df(spark, edge_case_documents(), clashing=True), 20
    )
    result = collect_dicts(write_shards(sharded, str(tmp_path / "shards")))
    assert len(shard_sizes(result, text_size)) <= 20
    assert Counter(
        (row["doc_id"], row["text"], row["range"]) for row in result
    ) == Counter((row["doc_id"], row["text"], "mine") for row in edge_case_documents())
