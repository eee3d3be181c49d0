import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from reviewloom.llm import queries
from reviewloom.llm.components import with_component_minimum
from reviewloom.llm.pivot_table import find_hamming_pairs
from reviewloom.llm.simhash import drop_near_duplicates, group_by_simhash
from tests.builders import collect_dicts, load, values
from tests.llm.samples import (
    document,
    make_documents_df,
    connected_components,
    edge_case_documents,
    random_text,
)


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_simhash_duplicates_matches_brute_force(spark, data_dir):
    rows = sorted(
        (row["doc_id"], fingerprint(row["text"])) for row in load(data_dir, "documents")
    )
    ids, fingerprints = zip(*rows)
    pairs = combinations(range(len(ids)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = connected_components(len(ids), edges)
    expected = [
        (doc_id, f"{bits:016x}", ids[root]) for (doc_id, bits), root in zip(rows, roots)
    ]
    result = queries.simhash_duplicates(spark, data_dir)
    assert values(result, "doc_id", "fingerprint", "component_id") == expected


@pytest.mark.parametrize(("distance", "cell_size"), [(2, 4), (3, 256)])
def test_finds_all_hamming_pairs_in_dense_clusters(spark, distance, cell_size):
    rng, fingerprints = random.Random(3), set()
    for center in (0, -1, rng.getrandbits(63)):
        bit_masks = [1 << bit for bit in rng.sample(range(63), 11)] + [-(1 << 63)]
        fingerprints |= {
            center ^ sum(rng.sample(bit_masks, rng.randint(0, 6))) for _ in range(250)
        }
    edges_df = find_hamming_pairs(
        spark.createDataFrame(pa.table({"node": [*fingerprints]})), distance, cell_size
    )
    pairs = combinations(sorted(fingerprints), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    assert values(edges_df, "node", "other") == expected


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain_edges = spark.range(200).selectExpr("id AS node", "id + 1 AS other")
    star_edges = spark.range(201, 2000).selectExpr("id AS node", "2000L AS other")
    nodes = spark.range(2002).selectExpr("id AS node", "id AS least")
    result = with_component_minimum(nodes, chain_edges.union(star_edges), "least")
    assert Counter(values(result, "least")) == {0: 201, 201: 1800, 2001: 1}


def test_group_by_simhash_handles_edge_case_rows(spark):
    rows = [
        *edge_case_documents(),
        document(5, random_text(1, 30).upper().replace(" ", "\t\n")),
    ]
    result = collect_dicts(
        group_by_simhash(make_documents_df(spark, rows, clashing=True))
    )
    component_ids = [
        9001,
        9001,
        9001,
        9001,
        5,
        None,
        9004,
        9004,
        9004,
        -(2**63),
        2**63 - 1,
        5,
    ]
    expected = [
        (row["doc_id"], fingerprint(row["text"]), n)
        for row, n in zip(rows, component_ids)
    ]
    actual = [
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in result
    ]
    assert Counter(actual) == Counter(expected)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    rows = [
        document(n, random_text(n % 2, 40), source)
        for n in range(4)
        for source in ("b", "a", "a")
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows, clashing=True)
    )
    assert values(deduplicated_df, "doc_id", "source", "leader") == [
        (0, "a", "mine"),
        (1, "a", "mine"),
    ]
