"""Joins that handle skewed keys.

None of them forces a broadcast. Spark broadcasts a side whose size is within the session's
``spark.sql.autoBroadcastJoinThreshold``; above that threshold the joins are salted.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.functions.times import epoch_micros
from laketrail.sources.scratch import materialize, materialize_with_metrics

# Adaptive query execution (AQE) splits a skewed partition into as many tasks as needed, but only
# if each side reads directly from its own shuffle. Any salt ensures that, so a few buckets suffice.
# Stateful streams run without AQE and rely on salting alone to distribute a hot key.
SALT_BUCKETS_WITH_AQE = 4
SALT_BUCKETS_WITHOUT_AQE = 64

# Keys with more lookup rows than this use a tiled join.
MAX_LOOKUP_ROWS = 64

# Tiled join sizing for hot keys: rows per side of each square tile, and tiles per task.
TILE_ROWS = 256
TILES_PER_TASK = 64

# Maximum number of fragments to inline in a single filter expression.
MAX_INLINE_FRAGMENTS = 64


def is_small(frame: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold.

    Always returns False on Spark Connect, which does not expose plan statistics.
    """
    if not hasattr(frame, "_jdf"):
        return False
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, salting the facts and replicating the lookup rows for each salt bucket.

    The salt comes from the fact's partition ID, so even identical rows are distributed. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    conf = facts.sparkSession.conf
    aqe_keys = ["spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"]
    uses_aqe = not facts.isStreaming and all(
        conf.get(key).lower() == "true" for key in aqe_keys
    )
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    n_salts = (
        SALT_BUCKETS_WITH_AQE
        if uses_aqe
        else min(SALT_BUCKETS_WITHOUT_AQE, n_partitions)
    )
    salted_df = facts.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed facts to a lookup table with few rows per key."""
    if is_small(lookup):
        return facts.join(lookup, list(keys), how)
    return salted_join(facts, lookup, keys, how)


def join_fanout(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join facts to a lookup table in which a minority of keys may have high fan-out.

    The facts are computed only once, and the lookup is read several times. Streams cannot be
    materialized, so they rely on their input files to distribute the work instead.
    """
    key_counts_df = (
        (lookup.coalesce(1) if is_small(lookup) else lookup).groupBy(*keys).count()
    )
    hot_keys_df = key_counts_df.filter(F.col("count") > MAX_LOOKUP_ROWS).select(*keys)
    if facts.isStreaming or hot_keys_df.isEmpty():
        return join_lookup(facts, lookup, keys)
    hot_keys_df = materialize(hot_keys_df)
    flagged_df = materialize(flag_matches(facts, hot_keys_df, keys, "_wide"))
    low_fanout_df = join_lookup(flagged_df.filter("NOT _wide"), lookup, keys)
    hot_lookup_df = materialize(join_lookup(lookup, hot_keys_df, keys, "left_semi"))
    return low_fanout_df.unionByName(
        join_pairs(flagged_df.filter("_wide"), hot_lookup_df, keys)
    ).drop("_wide")


def join_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join where a key may be skewed on both sides.

    Spark sizes tasks by their input, so one task would produce all pairs for such a key. To avoid
    that, the left side is hashed to the rows of a grid and the right side to its columns, and the
    resulting tiles are distributed across as many tasks as needed. Both sides are read twice.
    """
    keys_df = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    grid_sizes_df = keys_df.groupBy(*keys).agg(
        F.ceil(F.count_if("_left") / TILE_ROWS).alias("_row"),
        F.ceil(F.count_if(~F.col("_left")) / TILE_ROWS).alias("_column"),
    )
    n_tiles = F.col("_row") * F.col("_column")
    hot_keys_df, metrics = materialize_with_metrics(
        grid_sizes_df.filter(n_tiles > 1), n_tiles=F.sum(n_tiles)
    )
    if not metrics["n_tiles"]:
        return left.join(right, list(keys))
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(shuffle_partitions, metrics["n_tiles"] // TILES_PER_TASK)
    tile_keys = [*keys, "_row", "_column"]

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return (
            join_lookup(df, hot_keys_df, keys, "left")
            .fillna({"_row": 1, "_column": 1})
            .withColumn(hash_axis, F.pmod(F.xxhash64(*df.columns), hash_axis))
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)),
            )
            .repartition(n_tasks, *tile_keys)
        )

    pairs_df = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), tile_keys
    )
    return pairs_df.drop("_row", "_column")


def flag_matches(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's keys exist in the lookup."""
    keys_df = lookup.select(*keys).distinct().withColumn(name, F.lit(True))
    return join_lookup(facts, keys_df, keys, "left").withColumn(
        name, F.col(name).isNotNull()
    )


def range_join(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
    join: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = join_lookup,
) -> DataFrame:
    """Join on ``keys`` and ``start <= at <= end``, using time bins to avoid comparing all pairs.

    Each interval gets a bin size of one to four times its length, so it overlaps at most two bins.
    A point probes one bin for each bin size used by its key. It is therefore compared only with
    intervals within a few interval lengths of it, whether they last a second or a year, and a hot
    key is distributed across many bins. If many intervals may contain the same point, pass
    ``join_pairs`` as ``join``.
    """

    def bin_id(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("_grid"))

    start_us = epoch_micros(F.col(start))
    end_us = epoch_micros(F.col(end))
    sized_df = intervals_df.filter(F.col(start) <= F.col(end)).withColumn(
        "_grid", (F.ceil(F.log2(end_us - start_us + 1) / 2) * 2).cast("int")
    )
    binned_df = sized_df.withColumn(
        "_cell", F.explode(F.sequence(bin_id(start_us), bin_id(end_us)))
    )
    probes_df = join_lookup(
        points_df, sized_df.select(*keys, "_grid").distinct(), keys
    ).withColumn("_cell", bin_id(epoch_micros(F.col(at))))
    return (
        join(probes_df, binned_df, [*keys, "_grid", "_cell"])
        .filter(F.col(at).between(F.col(start), F.col(end)))
        .drop("_grid", "_cell")
    )


def filter_contains_any(
    frame: DataFrame, column: str, fragments_df: DataFrame
) -> DataFrame:
    """Keep rows whose ``column`` contains any string from the single-column ``fragments_df``.

    A short list is inlined as a filter, which Catalyst pushes down to the scan. Longer lists are
    matched with an equi-join on substrings.
    """
    distinct_df = fragments_df.toDF("_fragment").dropna().distinct()
    fragment_rows = distinct_df.take(MAX_INLINE_FRAGMENTS + 1)
    if len(fragment_rows) <= MAX_INLINE_FRAGMENTS:
        predicates = [F.col(column).contains(fragment) for (fragment,) in fragment_rows]
        return frame.filter(reduce(or_, predicates, F.lit(False)))
    input_df = materialize(frame)
    matches_df = _texts_with_fragment(
        input_df.select(column).distinct(), column, materialize(distinct_df)
    )
    return join_lookup(input_df, matches_df, [column], "left_semi").select(
        *frame.columns
    )


def _texts_with_fragment(
    texts_df: DataFrame, column: str, fragments_df: DataFrame
) -> DataFrame:
    """Find texts containing a fragment by joining substrings to power-of-two-length prefixes."""
    text = F.col(column)
    fragment = F.col("_fragment")
    width = F.col("_width")
    prefix_length = F.pow(2, F.length(F.bin(F.length(fragment))) - 1).cast("int")
    prefixes_df = fragments_df.withColumn("_head", F.left(fragment, prefix_length))
    widths = sorted(
        size for (size,) in prefixes_df.select(F.length("_head")).distinct().collect()
    )
    starts = F.sequence(F.lit(1), F.length(text) - width + 1)
    substrings = F.array_distinct(
        F.transform(starts, lambda start: text.substr(start, width))
    )
    probes_df = (
        texts_df.withColumn("_width", F.explode(F.lit(widths)))
        .filter(width <= F.length(text))
        .select(column, F.explode(substrings).alias("_head"))
    )
    matches_df = join_lookup(probes_df, prefixes_df, ["_head"]).filter(
        text.contains(fragment)
    )
    return matches_df.select(column).distinct()
