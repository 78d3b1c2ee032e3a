"""Window computations that avoid processing an entire group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laketrail.relational.joins import join_lookup
from laketrail.sources.scratch import materialize


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The keys must not be null.

    The input is read twice, so materialize it first if it is expensive to compute.
    """
    totals_df = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_lookup(df, totals_df, keys)


def with_suffix_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, value: Column
) -> DataFrame:
    """Add the group sum of ``value`` as ``total`` and its inclusive suffix sum as ``tail``.

    The suffix covers rows at or above the current ``order_col``. The window processes one row per
    distinct value, so use a low-cardinality column, such as a count. The input is read twice.
    """
    window = Window.partitionBy(*keys)
    sums_df = df.groupBy(*keys, order_col).agg(
        F.sum(F.sum(value)).over(window).alias("total"),
        F.sum(F.sum(value)).over(window.orderBy(F.desc(order_col))).alias("tail"),
    )
    return join_lookup(df, sums_df, [*keys, order_col])


def with_last_preceding_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows in the group (an as-of lookup).

    ``value`` must sort consistently with ``order_by``, e.g. a struct starting with those columns.
    """
    return _with_running_aggregate(df, keys, order_by, value, name, F.max, F.coalesce)


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in the group, or 0 for the first row."""

    def add(block_sum: Column, offset: Column) -> Column:
        return F.coalesce(block_sum, F.lit(0)) + F.coalesce(offset, F.lit(0))

    return _with_running_aggregate(df, keys, order_by, value, name, F.sum, add)


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate per block and combine it with the preceding blocks' totals.

    Blocks are range partitions, which Spark sizes by sampling, so a skewed group spans many.
    They are materialized because resampling after a failure would change their boundaries.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    blocks_df = materialize(partitioned_df.withColumn("_block", F.spark_partition_id()))
    preceding = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*keys, "_block").orderBy(*order_by).rowsBetween(*preceding)
    )
    carry_window = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding)
    carry_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(aggregate(value).alias("_total"))
        .select(
            *keys,
            "_block",
            aggregate(F.col("_total")).over(carry_window).alias("_carried")
        )
    )
    return (
        blocks_df.join(carry_df, [*keys, "_block"])
        .withColumn(
            name, combine(aggregate(value).over(block_window), F.col("_carried"))
        )
        .drop("_block", "_carried")
    )
