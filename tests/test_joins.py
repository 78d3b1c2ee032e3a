"""Tests comparing skew-resistant joins and windows with plain or brute-force equivalents."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from laketrail.relational import joins, windows
from laketrail.relational.projection import compute_once
from laketrail.session import settings
from tests.comparing import tuples


@pytest.fixture
def facts(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 50)
    return spark.range(2000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_a_plain_join(spark, facts, how):
    rows = [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(rows, "key long, value string")
    salted_df = joins.salted_join(facts, lookup_df, ["key"], how)
    assert tuples(salted_df) == tuples(facts.join(lookup_df, "key", how))


def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(
    spark, facts, without_broadcasts
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.join_lookup(facts, spark.range(50).toDF("key"), ["key"])
        key_partition_counts = tuples(joined_df.select("key", F.spark_partition_id()))
    assert max(key_partition_counts.values()) < 1000 / 2


def test_adaptive_execution_can_split_a_salted_key_further(
    spark, without_broadcasts, capsys
):
    skew_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    facts_df = spark.range(20_000, numPartitions=16).withColumn(
        "key", F.least("id", F.lit(20))
    )
    with settings(spark, skew_conf):
        joined_df = joins.join_lookup(
            facts_df, facts_df.groupBy("key").count(), ["key"]
        )
        assert len(joined_df.collect()) == 20_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_join_pairs_emits_each_pair_once_and_spreads_hot_key(facts, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    left_df = facts.filter("id < 400")
    right_df = facts.filter("id < 300").withColumnRenamed("id", "other_id")
    pairs_df = joins.join_pairs(left_df, right_df, ["key"])
    assert tuples(pairs_df) == tuples(left_df.join(right_df, "key"))
    assert max(tuples(pairs_df.select(F.spark_partition_id())).values()) < 200 * 150 / 3


def test_range_join_matches_every_interval_containing_a_point(spark):
    rng = Random(5)

    def to_timestamp(seconds):
        return datetime(1970, 1, 1) + timedelta(seconds=seconds)

    points = [
        (rng.randrange(2), to_timestamp(rng.randrange(-300, 300))) for _ in range(200)
    ]
    starts = [rng.randrange(-300, 300) for _ in range(80)]
    durations = [-5, 0, 1e-6, 1, 17, 250, 10**10]
    intervals = [
        (
            rng.randrange(2),
            to_timestamp(start),
            to_timestamp(start + rng.choice(durations)),
        )
        for start in starts
    ]
    joined_df = joins.range_join(
        spark.createDataFrame([*points, (0, None)], "key int, at timestamp_ntz"),
        spark.createDataFrame(
            [*intervals, (0, None, None)], "key int, a timestamp_ntz, b timestamp_ntz"
        ),
        keys=["key"],
        at="at",
        start="a",
        end="b",
    )
    assert tuples(joined_df) == Counter(
        (key, timestamp, start, end)
        for key, timestamp in points
        for interval_key, start, end in intervals
        if key == interval_key and start <= timestamp <= end
    )


@pytest.mark.parametrize("n_fragments", [0, 5, 3 * joins.MAX_INLINE_FRAGMENTS])
@pytest.mark.parametrize("extra", [[], [""]])
def test_filter_contains_any_matches_literal_substrings(spark, n_fragments, extra):
    rng = Random(7)

    def random_string(min_length, max_length):
        return "".join(rng.choices("ab_%é", k=rng.randint(min_length, max_length)))

    uris = [random_string(0, 12) for _ in range(300)]
    fragments = [random_string(4, 9) for _ in range(n_fragments)] + extra
    matched_df = joins.filter_contains_any(
        spark.createDataFrame([(value,) for value in [*uris, None]], "uri string"),
        "uri",
        spark.createDataFrame([(value,) for value in fragments * 2], "fragment string"),
    )
    assert tuples(matched_df) == Counter(
        (uri,) for uri in uris if any(fragment in uri for fragment in fragments)
    )


def test_running_values_carry_across_blocks_of_a_skewed_group(facts):
    hot_key_df = facts.filter("key = 0")
    id_col = F.col("id")
    ids = range(0, 2000, 2)
    last_value_df = windows.with_last_preceding_value(
        hot_key_df, ["key"], ["id"], F.when(id_col % 600 == 0, id_col), "last"
    )
    assert tuples(last_value_df.select("id", "last")) == Counter(
        (n, (n - 1) // 600 * 600 if n else None) for n in ids
    )
    prefix_sums_df = windows.with_exclusive_prefix_sum(
        hot_key_df, ["key"], ["id"], id_col, "before"
    )
    assert tuples(prefix_sums_df.select("id", "before")) == Counter(
        zip(ids, accumulate(ids, initial=0))
    )


def test_suffix_sums_include_tied_rows(spark):
    df = spark.createDataFrame(
        [(1, 5), (1, 5), (1, 7), (1, 2), (2, 5)], "key int, level int"
    )
    suffix_sums_df = windows.with_suffix_sums(df, ["key"], "level", F.lit(1))
    assert tuples(suffix_sums_df) == {
        (1, 7, 4, 1): 1,
        (1, 5, 4, 3): 2,
        (1, 2, 4, 4): 1,
        (2, 5, 1, 1): 1,
    }


def test_compute_once_prevents_reevaluation_in_filter(spark, capsys):
    digest = F.md5(F.col("id").cast("string"))
    compute_once(spark.range(3), digest=digest).filter("digest > 'a'").explain()
    assert capsys.readouterr().out.count("md5(") == 1
