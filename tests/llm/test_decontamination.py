"""Test spaced-seed matching against a brute-force comparison of every alignment."""

import random
import re
from collections import Counter
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pytest

from laketrail.llm import decontamination, queries
from laketrail.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.comparing import records, tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_rows

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


@pytest.fixture
def items(stored):
    return lambda pairs: stored(
        [dict(zip(ITEMS_SCHEMA.names, pair)) for pair in pairs], ITEMS_SCHEMA
    )


def reference_overlaps(doc_id: int, doc_text: str, item_id: int, item_text: str):
    doc_words = doc_text.split()
    item_words = item_text.split()
    min_matches = min(13, ceil(len(item_words) * 13 / 16))
    for offset in range(-len(doc_words), len(item_words)):
        positions = range(
            max(0, -offset), min(len(doc_words), len(item_words) - offset)
        )
        matches = [i for i in positions if doc_words[i] == item_words[i + offset]]
        windows = [
            matches[i : i + min_matches] for i in range(len(matches) - min_matches + 1)
        ]
        covered = {
            pos for window in windows if window[-1] - window[0] < 16 for pos in window
        }
        if covered:
            yield doc_id, item_id, min(covered), max(covered), min(
                covered
            ) + offset, len(covered)


def contaminated_doc_ids(df) -> set:
    return {row["doc_id"] for row in records(df) if row["contaminated"]}


@pytest.mark.parametrize("crowded", [False, True])
def test_overlaps_match_brute_force(
    documents, items, without_broadcasts, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(
            decontamination, "_seed_filter", lambda *_: ~np.zeros(4, np.uint64)
        )
    rng = random.Random(3)
    item_texts = [generate_text(n, n) for n in (7, 8, 12, 13, 16, 40, 150)] + [
        "la " * 30
    ]
    texts = ["la " * 100]
    for i in range(80):
        substitution_rate = rng.choice([0, 0, 0.1, 0.2, 0.35])
        mutated_words = [
            "other" if rng.random() < substitution_rate else w
            for w in item_texts[i % 8].split()
        ]
        texts.append(
            " ".join(
                [generate_text(1000 + i, i), *mutated_words, generate_text(i + 500, 5)]
            )
        )
    expected = Counter(
        overlap
        for doc in enumerate(texts)
        for item in enumerate(item_texts)
        for overlap in reference_overlaps(*doc, *item)
    )
    assert {overlap[1] for overlap in expected} == set(range(8))
    assert (
        tuples(find_overlaps(documents(texts), items(enumerate(item_texts))))
        == expected
    )


def test_sixteen_word_window_tolerates_three_substitutions_but_not_four(
    documents, items
):
    words = [f"w{i}" for i in range(16)]
    substitutions = [*combinations(range(16), 3), (0, 5, 10, 15), (1, 2, 3, 4)]
    texts = [
        " ".join("x" if i in positions else word for i, word in enumerate(words))
        for positions in substitutions
    ]
    flagged_df = flag_contamination(documents(texts), items([(1, " ".join(words))]))
    assert contaminated_doc_ids(flagged_df) == set(range(len(texts) - 2))


def test_substitution_tolerance_scales_with_length_for_short_items(documents, items):
    tolerance_by_length = dict(enumerate([0] * 5 + [1] * 5 + [2] * 5, start=1))
    benchmark_items, texts, expected = [], [], set()
    for length, max_substitutions in tolerance_by_length.items():
        words = [f"i{length}w{i}" for i in range(length)]
        benchmark_items.append((length, " ".join(words)))
        for positions in (
            positions
            for n in range(max_substitutions + 2)
            for positions in combinations(range(length), n)
        ):
            if len(positions) <= max_substitutions:
                expected.add(len(texts))
            mutated_words = [
                "x" if i in positions else word for i, word in enumerate(words)
            ]
            texts.append(
                " ".join([generate_text(length, len(texts) % 70), *mutated_words])
            )
    assert (
        contaminated_doc_ids(
            flag_contamination(documents(texts), items(benchmark_items))
        )
        == expected
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        decontamination.MatchTolerance(masks=("11111111",))


def test_flags_sample_documents_containing_benchmark_items(spark, sample):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    item_texts = [normalize(row["text"]) for row in read_rows(sample, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in read_rows(sample, "documents")
    }
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in item_texts)
    }
    assert (
        contaminated_doc_ids(queries.query_benchmark_contamination(spark, str(sample)))
        == expected_ids
        != set()
    )


def test_handles_edge_cases_in_documents_and_benchmark(documents, items):
    item_text = generate_text(1, 20)
    chinese_text = "今天天气很好我们一起去公园散步然后回家吃饭"
    benchmark_df = items(
        [
            (None, item_text),
            (2, chinese_text),
            (2, chinese_text),
            (3, None),
            (3, ""),
            (4, "one"),
        ]
    )
    contaminated_docs = [
        (None, item_text.upper().replace(" ", ",\n")),
        *[(50, f"“{item_text}”")] * 2,
        (51, f"他说{chinese_text}。"),
        (52, f"{generate_text(2, 400_000)} {item_text}"),
    ]
    docs_df = documents(
        [*EDGE_CASE_TEXTS, (50, generate_text(3, 30)), *contaminated_docs]
    )
    flagged_df = flag_contamination(docs_df, benchmark_df)
    assert tuples(
        flagged_df.filter("contaminated").drop("contaminated", "item_word")
    ) == {
        (EDGE_CASE_TEXTS.index("one"), 1, 0, 0, 4, 1): 1,
        (None, 1, 0, 19, None, 20): 1,
        (50, 1, 0, 19, None, 20): 2,
        (51, 1, 2, 22, 2, 21): 1,
        (52, 1, 400_000, 400_019, None, 20): 1,
    }
    assert tuples(drop_contaminated(docs_df, benchmark_df)) == tuples(
        documents([*EDGE_CASE_TEXTS, (50, generate_text(3, 30))]).filter(
            "text IS DISTINCT FROM 'one'"
        )
    )


def test_empty_tables(documents, items):
    assert (
        flag_contamination(documents([]), items([(1, generate_text(1, 20))])).count()
        == 0
    )
    assert tuples(flag_contamination(documents([generate_text(1, 20)]), items([]))) == {
        (0, False, 0, None, None, None, None, None): 1
    }
