"""Tests for content-defined line chunking and deduplication against a reference implementation."""

import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from laketrail.llm import line_chunks, queries
from laketrail.llm.line_chunks import (
    ChunkingConfig,
    drop_repeated_chunks,
    remove_repeated_chunks,
)
from tests.comparing import records, tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_lines

BLOCK = generate_lines(0, 60)


def text(*parts: list[str]) -> str:
    return "\n".join(line for part in parts for line in part)


def collect_chunk_spans(
    docs, chunking=line_chunks.DEFAULT_CHUNKING
) -> list[tuple[int, str, list[range]]]:
    chunked_df = docs.select(
        "doc_id", "text", line_chunks.split_into_chunks(F.col("text"), chunking)
    )
    return [
        (
            doc_id,
            content,
            [range(start, start + n_lines) for start, n_lines, _ in chunks],
        )
        for doc_id, content, chunks in sorted(tuples(chunked_df))
    ]


def reference_remove_duplicate_chunks(
    docs, chunking=line_chunks.DEFAULT_CHUNKING
) -> dict[int, str]:
    """At each line, remove the longest previously seen run if it meets the size thresholds."""
    occurrences, deduplicated = {}, {}
    for doc_id, content in sorted(collect_texts_by_id(docs).items()):
        lines, removed_indices = content.split("\n"), set()
        for start, line in enumerate(lines):
            previous = occurrences.setdefault(line, [])
            matches = (
                commonprefix([lines[start:], other[offset:]])
                for other, offset in previous
            )
            run = max(matches, key=len, default=[])
            n_bytes = sum(
                len(run_line.encode()) for run_line in run if run_line.strip()
            )
            if len(run) >= chunking.min_lines and n_bytes >= chunking.min_bytes:
                removed_indices.update(range(start, start + len(run)))
            previous.append((lines, start))
        deduplicated[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return deduplicated


def collect_texts_by_id(df) -> dict:
    return dict(tuples(df.select("doc_id", "text")).keys())


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, min_lines=4)]
)
def test_chunks_cover_text_with_shift_invariant_boundaries(documents, chunking):
    docs = documents(
        [
            text(generate_lines(n + 1, n), BLOCK, generate_lines(n + 20, 3))
            for n in range(8)
        ]
    )
    margin = chunking.window + chunking.min_lines
    inner_boundaries = set()
    for shift, content, spans in collect_chunk_spans(docs, chunking):
        assert (spans[0].start, spans[-1].stop) == (0, content.count("\n") + 1)
        assert all(
            previous.stop == current.start for previous, current in pairwise(spans)
        )
        assert min(map(len, spans)) >= chunking.min_lines
        boundaries = [span.start - shift for span in spans]
        inner_boundaries.add(
            tuple(pos for pos in boundaries if margin <= pos < len(BLOCK) - margin)
        )
    (boundaries,) = inner_boundaries
    assert len(boundaries) >= 3


def test_keeps_duplicate_block_only_in_first_document(documents, without_broadcasts):
    unique_lines = {
        doc_id: (generate_lines(doc_id, doc_id), generate_lines(doc_id + 50, 2))
        for doc_id in range(1, 9)
    }
    docs = documents(
        [
            (doc_id, text(head, BLOCK, tail))
            for doc_id, (head, tail) in unique_lines.items()
        ]
    )
    result_df = remove_repeated_chunks(docs)
    rows = {row["doc_id"]: row for row in result_df.collect()}
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .*row#.*Exchange hashpartitioning\(doc", plan)
    assert {
        doc_id: row["text"] for doc_id, row in rows.items()
    } == reference_remove_duplicate_chunks(docs)
    assert rows.pop(1)["n_removed_lines"] == 0
    for doc_id, row in rows.items():
        head, tail = unique_lines[doc_id]
        assert row["n_removed_lines"] == len(BLOCK)
        assert row["text"].startswith(text(head)) and row["text"].endswith(text(tail))


def test_removes_short_duplicate_blocks_entirely(documents):
    cases = [(size, shift) for size in range(2, 9) for shift in range(5)]
    docs = documents(
        text(
            generate_lines(100 + doc_id, shift),
            generate_lines(size, size),
            generate_lines(200 + doc_id, doc_id % 3),
        )
        for doc_id, (size, shift) in enumerate(cases)
    )
    rows = remove_repeated_chunks(docs).collect()
    assert {
        row["doc_id"]: row["text"] for row in rows
    } == reference_remove_duplicate_chunks(docs)
    for row in rows:
        size, shift = cases[row["doc_id"]]
        assert row["removed"] == ([(shift, size)] if shift else [])


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, min_lines=4)]
)
def test_removes_overlapping_duplicates_with_short_and_blank_lines(documents, chunking):
    def drop_blank_lines(texts):
        return {
            key: list(filter(str.strip, value.split("\n")))
            for key, value in texts.items()
        }

    rng = random.Random(1)
    source_lines = rng.choices(
        [*"abcdé}", "", "", " ", "ten  bytes", *BLOCK[:2]], k=200
    )
    source_lines += rng.choices("abc", k=60)

    def sample_passage():
        start = rng.randrange(len(source_lines))
        return source_lines[start : start + rng.choice([2, 3, 5, 8, 40])]

    docs = documents(
        text(sample_passage(), sample_passage(), sample_passage()) for _ in range(60)
    )
    actual = collect_texts_by_id(remove_repeated_chunks(docs, chunking))
    assert (
        drop_blank_lines(actual)
        == drop_blank_lines(reference_remove_duplicate_chunks(docs, chunking))
        != drop_blank_lines(collect_texts_by_id(docs))
    )


def test_removes_long_blank_run_inside_duplicate_block(documents):
    block = [BLOCK[0], *[""] * 50_000, "}"]
    docs = documents([text(block), text(["before"], block, ["after"])])
    assert collect_texts_by_id(remove_repeated_chunks(docs)) == {
        0: text(block),
        1: "before\nafter",
    }


def test_sample_deduplication_matches_reference(spark, sample):
    docs = queries.table(spark, str(sample), "documents")
    actual = collect_texts_by_id(queries.query_deduplicated_lines(spark, str(sample)))
    assert (
        actual == reference_remove_duplicate_chunks(docs) != collect_texts_by_id(docs)
    )


def test_hash_collisions_do_not_remove_distinct_chunks(documents, monkeypatch):
    original_fn = line_chunks.chunks_and_windows

    def build_colliding_chunks(*args):
        return F.transform(
            original_fn(*args), lambda span: span.withField("digest", F.lit(0))
        )

    monkeypatch.setattr(line_chunks, "chunks_and_windows", build_colliding_chunks)
    texts = [
        text(generate_lines(1, 9)),
        text(generate_lines(2, 9)),
        text(generate_lines(1, 9)),
    ]
    assert collect_texts_by_id(remove_repeated_chunks(documents(texts))) == {
        0: texts[0],
        1: texts[1],
        2: "",
    }


def test_edge_case_short_and_single_line_texts_are_unchanged(documents):
    texts = 2 * [*EDGE_CASE_TEXTS, "}\n}\n}\n}", BLOCK[0]]
    docs = documents(texts)
    assert collect_texts_by_id(remove_repeated_chunks(docs)) == dict(enumerate(texts))
    assert tuples(drop_repeated_chunks(docs, length_column="n_chars")) == tuples(docs)


def test_removes_duplicates_within_long_document(documents):
    (row,) = records(remove_repeated_chunks(documents([text(*[BLOCK] * 1000)])))
    assert set(row["text"].split("\n")) == set(BLOCK)
    assert 60_000 - row["n_removed_lines"] == row["text"].count("\n") + 1 < 80


def test_handles_ties_null_ids_and_duplicate_rows(documents):
    block = text(BLOCK)
    extended_block = text(BLOCK, generate_lines(1, 5))
    docs = documents(
        [(None, block), (5, block), (5, block), (6, block), (8, extended_block)]
    )
    deduplicated_df = drop_repeated_chunks(docs, length_column="n_chars")
    assert deduplicated_df.dtypes == docs.dtypes
    rows = records(deduplicated_df)
    assert Counter((row["doc_id"], row["text"] == block) for row in rows) == {
        (5, True): 2,
        (8, False): 1,
    }
    assert all(row["n_chars"] == len(row["text"]) < len(extended_block) for row in rows)


def test_handles_empty_input(documents):
    assert remove_repeated_chunks(documents([])).count() == 0
    assert drop_repeated_chunks(documents([])).count() == 0
