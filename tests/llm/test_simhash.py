"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from laketrail.llm import queries, simhash
from tests.comparing import records, tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    document_rows,
    generate_text,
    read_rows,
    write_table,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def partition(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_on_edge_cases(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "a b a b a b a",
        generate_text(1, 400_000),
    ]
    fingerprints_df = documents(texts).select(
        "doc_id", simhash.simhash_fingerprint("text")
    )
    assert {doc_id: value % 2**64 for doc_id, value in tuples(fingerprints_df)} == {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }


def test_groups_match_brute_force_on_sample_and_sliding_windows(
    spark, sample, tmp_path
):
    words = generate_text(1, 1300).split()
    sliding_windows = [
        (10**6 - shift, " ".join(words[shift : shift + 1000])) for shift in range(300)
    ]
    rows = read_rows(sample, "documents") + document_rows(sliding_windows)
    write_table(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    assert tuples(queries.query_near_duplicates(spark, str(tmp_path))) == {
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id): 1
        for doc_id, group_id in partition(fingerprints, similar_pairs).items()
    }


@pytest.mark.parametrize(
    ("max_distance", "segments", "bucket_rows"),
    [(2, 2, 1000), (2, 2, 3), (3, 2, 3), (3, 4, 1000), (1, 3, 2), (0, 2, 2)],
)
def test_connected_components_match_brute_force(
    stored, max_distance, segments, bucket_rows
):
    rng = random.Random(5)
    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(values) < 400:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    values = {value - 2**64 * (value >= 2**63) for value in values}
    values_df = stored(
        [{"value": value} for value in values], pa.schema({"value": pa.int64()})
    )
    fingerprints_df = values_df.select("value").toDF("fingerprint")
    edges = tuples(
        simhash.link_fingerprints(fingerprints_df, max_distance, segments, bucket_rows)
    )
    similar_pairs = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(0 < hamming_distance(*edge) <= max_distance for edge in edges)
    assert partition(values, edges) == partition(values, similar_pairs)


def test_handles_ties_null_ids_and_duplicate_rows(documents, without_broadcasts):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    null_id_text = generate_text(3, 80)
    rows = [
        (7, text),
        (7, text),
        (7, text.upper()),
        (None, text),
        (9, text),
        (7, other_text),
    ]
    docs = documents(
        [
            *rows,
            (None, null_id_text),
            (None, null_id_text),
            (4, None),
            (3, " "),
            (5, ""),
        ]
    )
    groups_df = simhash.find_near_duplicate_groups(docs).drop("fingerprint")
    assert tuples(groups_df) == Counter(
        [
            *[(7, 7)] * 4,
            (None, 7),
            (9, 7),
            (None, None),
            (None, None),
            (3, 3),
            (4, 3),
            (5, 3),
        ]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row["doc_id"], row["text"].lower()) for row in records(deduplicated_df)
    ) == Counter([(7, text), (7, other_text), (None, null_id_text), (3, " ")])


def test_handles_empty_input(documents):
    assert simhash.find_near_duplicate_groups(documents([])).count() == 0
    assert simhash.drop_near_duplicates(documents([])).count() == 0
