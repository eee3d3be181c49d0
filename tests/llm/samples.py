"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row document lines removed removed_lines node leader fingerprint length size key draw target "
    "copies position range shard slot scores toxic_score canonical digest owner count a.b`c"
).split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    letters = (
        rng.choices("ghiklmnoprstuv", k=rng.randint(2, 7)) for _ in range(num_words)
    )
    return " ".join(map("".join, letters))


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def edge_case_documents() -> list[dict]:
    """Return rows with nulls in each column, empty and very long texts, duplicate rows and IDs."""
    return [
        dict.fromkeys(SCHEMA.names),
        document(9001, None),
        document(9002, "", None),
        document(9003, " \n\t\r\n"),
        document(None, random_text(1, 30)),
        document(None, random_text(2, 30), None),
        *[document(9004, random_text(3, 80))] * 2,
        document(9004, random_text(4, 80)),
        document(-(2**63), "Éa b 𠮷庐 读书 <|endoftext|>\x00"),
        document(
            2**63 - 1, "\n".join(random_text(seed, 6) for seed in range(100, 20_100))
        ),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[dict], clashing: bool = False
) -> DataFrame:
    documents = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(2)
    return documents.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS if clashing)
    )


def connected_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]
