import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from reviewloom.llm import queries
from reviewloom.llm.packing import (
    tokenize_and_chunk,
    assemble_sequences,
    pack_chunks,
    plan_slots,
)
from reviewloom.llm.tokenizer import build_encoder, read_tokenizer_definition
from tests.builders import collect_dicts, load, values
from tests.llm.samples import make_documents_df, make_documents, edge_case_documents

TOKENIZER = Tokenizer.from_str(read_tokenizer_definition())
ENCODE = build_encoder(read_tokenizer_definition())


def encode_text(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def split_into_chunks(rows: list[dict], capacity: int) -> list[tuple]:
    chunks = []
    for row in rows:
        ids = np.array([*encode_text(row["text"]), 0], "<u4")
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            chunks.append(
                (
                    row["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    ids[start:end].tobytes(),
                )
            )
    return chunks


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        candidates = [size for size in fill_sizes if size + length <= capacity]
        if candidates:
            fill_sizes.remove(max(candidates))
        fill_sizes.append(max(candidates, default=0) + length)
    return sorted(fill_sizes)


def checked_fill_sizes(placements: list[dict]) -> list[int]:
    fill_sizes = defaultdict(int)
    for row in sorted(placements, key=lambda row: row["offset"]):
        assert row["offset"] == fill_sizes[row["sequence_id"]]
        fill_sizes[row["sequence_id"]] += row["length"]
    assert sorted(fill_sizes) == [*range(len(fill_sizes))]
    return sorted(fill_sizes.values())


@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    placements = [
        {
            "length": slots.length,
            "sequence_id": slots.first_sequence + n // slots.each,
            "offset": slots.first_offset + n % slots.each * slots.length,
        }
        for slots in plan_slots(Counter(lengths), 24)
        for n in range(slots.end_rank - slots.first_rank)
    ]
    assert checked_fill_sizes(placements) == reference_best_fit(lengths, 24)


def test_plan_size_does_not_grow_with_chunk_counts():
    assert len([*plan_slots({n: 10**12 // n for n in range(1, 2049)})]) < 20_000
    with pytest.raises(ValueError, match="from 1 to 2048"):
        next(plan_slots({2049: 1}))


@settings(deadline=None)
@given(
    st.lists(st.text() | st.sampled_from([" ", "\n", "'s", " ", "<|endoftext|>", "12"]))
)
def test_fast_encoder_matches_reference_tokenizer(parts):
    assert ENCODE("".join(parts)).tolist() == encode_text("".join(parts))


def test_unsupported_texts_and_vocabularies_fall_back_to_general_encoder():
    padded_text = " " * 1_100_000 + "end"
    assert ENCODE(padded_text).tolist() == encode_text(padded_text)
    definition = read_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = encode_text("Two  Words", Tokenizer.from_str(definition))
    assert build_encoder(definition)("Two  Words").tolist() == expected


def test_query_matches_brute_force(spark, data_dir):
    placements = collect_dicts(queries.packed_pieces(spark, data_dir))
    chunks = split_into_chunks(load(data_dir, "documents"), 2048)
    expected = [(*key, zlib.crc32(ids)) for *key, ids in chunks]
    assert sorted(tuple(row.values())[:5] for row in placements) == sorted(expected)
    assert checked_fill_sizes(placements) == reference_best_fit(
        [row[3] for row in expected], 2048
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = edge_case_documents() + make_documents(
        " a" * num_words for num_words in (62, 63, 64, 127)
    )
    chunks = tokenize_and_chunk(
        make_documents_df(spark, rows, clashing=True), capacity=64
    )
    packed = pack_chunks(chunks.withColumns({"rank": lit(-1), "offset": lit(-1)}), 64)
    sequences = dict(values(assemble_sequences(packed), "sequence_id", "token_ids"))
    placements, unpacked = collect_dicts(packed), []
    for row in placements:
        ids = sequences[row["sequence_id"]][4 * row["offset"] :][: 4 * row["length"]]
        unpacked.append((row["doc_id"], row["piece"], row["start"], row["length"], ids))
    assert Counter(unpacked) == Counter(split_into_chunks(rows, 64))
    assert max(checked_fill_sizes(placements)) == 64 and {
        row["rank"] for row in placements
    } == {-1}
