"""Tests that Bloom filtering changes which rows are shuffled without changing join results."""

import pytest
from pyspark.sql import functions as F

from laketrail.llm import sieve
from laketrail.llm.documents import select_keyed_texts
from laketrail.sources.scratch import materialize
from tests.comparing import tuples
from tests.llm.corpus import EDGE_CASE_TEXTS

N_ROWS = 5000


@pytest.fixture
def rows(documents):
    null_id_rows = [(None, text) for text in 2 * EDGE_CASE_TEXTS]
    return select_keyed_texts(
        documents([*(f"text {i}" for i in range(N_ROWS)), *null_id_rows])
    )


@pytest.fixture
def lookup(rows):
    subset_df = rows.filter((F.col("doc.id") % 10 == 0) | F.col("text").isNull())
    return materialize(subset_df.select("doc", F.lit(1).alias("found")).distinct())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(rows, lookup):
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(rows, lookup, "doc")
    assert tuples(candidates_df) + tuples(unmatched_df) == tuples(rows)
    assert unmatched_df.join(lookup, "doc").isEmpty()
    assert candidates_df.count() < 0.13 * N_ROWS
    assert (
        "Exchange hashpartitioning"
        not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "max_blocks", [sieve.MAX_BLOCKS, 4, 1], ids=["roomy", "crowded", "full"]
)
def test_bloom_join_is_exact_at_any_filter_size(
    rows, lookup, without_broadcasts, monkeypatch, max_blocks
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    for how in ("left", "left_anti"):
        expected = tuples(rows.join(lookup, "doc", how))
        assert tuples(sieve.bloom_join(rows, lookup, "doc", how)) == expected


def test_handles_empty_lookup_and_empty_input(rows, lookup):
    assert [
        df.count() for df in sieve.split_by_bloom_filter(rows, lookup.limit(0), "doc")
    ] == [0, rows.count()]
    assert [
        df.count() for df in sieve.split_by_bloom_filter(rows.limit(0), lookup, "doc")
    ] == [0, 0]
