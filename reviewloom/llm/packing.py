"""Pack documents into training sequences with best-fit bin packing (Ding et al., 2024).

Packing is planned on a histogram of chunk lengths (Krell et al., 2021), so the size of the plan
depends on the sequence length rather than the number of documents.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    xxhash64,
)

from reviewloom.functions.arrays import collect_in_order
from reviewloom.llm.corpus import wrap_rows, readable, unwrap_rows
from reviewloom.llm.running import bucket_count, with_exclusive_prefix_sum
from reviewloom.llm.tokenizer import build_encoder, read_tokenizer_definition
from reviewloom.session import materialize_as_parquet, repartition_if_needed

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BATCH_SIZE = 512


class SlotRange(NamedTuple):
    """Slots for the chunks of a given length with `first_rank <= rank < end_rank`.

    The chunks fill consecutive sequences starting at `first_sequence`, with `each` chunks per
    sequence beginning at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    first_offset: int


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document),
    `length` and `token_ids` (little-endian uint32). Every chunk except a document's first has
    `capacity` tokens. Null or empty text yields only the EOS token. Duplicate rows and null ids
    are chunked like any other row.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_file)
    )
    eos_bytes = np.array([eos_token_id], _TOKEN_ID_DTYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(tokenizer_bc.value)
        for batch in batches:
            for start in range(0, len(batch), _BATCH_SIZE):
                doc_ids, texts = batch.slice(start, _BATCH_SIZE).columns
                ids = [
                    encode(text.as_py()).astype(_TOKEN_ID_DTYPE).tobytes() + eos_bytes
                    for text in texts
                ]
                yield pa.record_batch(
                    [doc_ids, pa.array(ids, pa.binary())], ["doc_id", "ids"]
                )

    texts = repartition_if_needed(documents).select(
        col("doc_id").cast("long"), readable("text")
    )
    num_tokens = (F.length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("long")
    chunk_ends = sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))
    start = greatest(col("end") - capacity, lit(0))
    length = col("end") - start
    byte_offset, byte_count = (
        (n * _TOKEN_ID_DTYPE.itemsize).cast("int") for n in (start, length)
    )
    return (
        texts.mapInArrow(tokenize, "doc_id long, ids binary")
        .select("doc_id", "ids", posexplode(chunk_ends).alias("piece", "end"))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            length.alias("length"),
            substring("ids", byte_offset + 1, byte_count).alias("token_ids"),
        )
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int = MAX_SEQUENCE_LENGTH
) -> Iterator[SlotRange]:
    """Plan a best-fit-decreasing packing from a histogram of chunk lengths.

    Consecutive sequences with the same free space are filled in one step, which gives exactly the
    same result as placing the chunks one at a time.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    bins: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence, number of sequences)
    next_id = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit = bisect_left(bins, (length,))
            is_new = best_fit == len(bins)
            free_space, first_id, available = (
                (capacity, next_id, remaining) if is_new else bins.pop(best_fit)
            )
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            yield SlotRange(
                length,
                rank,
                rank + used * per_sequence,
                first_id,
                per_sequence,
                capacity - free_space,
            )
            rank += used * per_sequence
            insort(bins, (free_space - per_sequence * length, first_id, used))
            if is_new:
                next_id += used
            elif used < available:
                insort(bins, (free_space, first_id + used, available - used))


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add a `sequence_id` (consecutive from 0) and an `offset` to rows with a `length`.

    Chunks of the same length are assigned to their planned slots in row-hash order, which shuffles
    the corpus deterministically. Duplicate rows each get their own slot.
    """
    spark = chunks.sparkSession
    rows = materialize_as_parquet(
        wrap_rows(chunks, length=col("length"), lot=xxhash64("*"))
    )
    counts = rows.groupBy("length").count().toArrow()
    histogram = dict(zip(*counts.to_pydict().values()))
    slots = pa.Table.from_pylist(
        [slot_range._asdict() for slot_range in plan_slots(histogram, capacity)],
        pa.schema([(name, pa.int64()) for name in SlotRange._fields]),
    )
    # The size of both broadcast tables is bounded by `capacity`, regardless of the chunk count.
    bucketed = rows.join(broadcast(spark.createDataFrame(counts)), "length").withColumn(
        "cell", pmod("lot", bucket_count("count"))
    )
    ranked = with_exclusive_prefix_sum(
        bucketed, "length", "cell", ["lot"], lit(1), "rank"
    )
    with_slots = ranked.join(broadcast(spark.createDataFrame(slots)), "length")
    return unwrap_rows(
        with_slots.filter("first_rank <= rank AND rank < end_rank"),
        sequence_id=expr("first_sequence + (rank - first_rank) div each"),
        offset=expr("first_offset + (rank - first_rank) % each * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `token_ids` and its chunks' `doc_ids` and `offsets`."""
    chunk = struct("doc_id", "offset", "token_ids")
    grouped = packed.groupBy("sequence_id").agg(
        collect_in_order(chunk, "offset").alias("parts")
    )
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
