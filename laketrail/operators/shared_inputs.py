"""Find jobs with similar inputs and sets of tables that are frequently read together.

Both algorithms are exact. They process tables in ascending order of reader count, so a lookup
table read by nearly every job doesn't generate a candidate for every pair of its readers.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.functions.requests import is_read
from laketrail.relational.joins import join_fanout, join_lookup, join_pairs
from laketrail.relational.windows import with_group_totals, with_suffix_sums
from laketrail.sources.scratch import materialize


def _inputs(mapping: DataFrame) -> DataFrame:
    """Return ``job_id``, ``table_id`` and the table's ``n_readers`` for each read dependency."""
    reads = mapping.filter(is_read()).select("job_id", "table_id")
    return with_group_totals(reads, ["table_id"], n_readers=F.count("*"))


def similar_jobs(
    mapping: DataFrame, min_similarity: float = 0.5, min_shared: int = 2
) -> DataFrame:
    """Find job pairs with at least ``min_shared`` common inputs and ``min_similarity`` (Jaccard).

    Candidates come from prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008): if two sets
    must share k tables, each has k tables at least as frequent as the rarest shared one.
    """

    def required_overlap(size: Column, other_size: Column) -> Column:
        jaccard_bound = (size + other_size) * min_similarity / (1 + min_similarity)
        return F.greatest(F.ceil(jaccard_bound - 1e-9), F.lit(min_shared))

    ranked = with_suffix_sums(_inputs(mapping), ["job_id"], "n_readers", F.lit(1))
    inputs = materialize(ranked.select("job_id", "table_id", "total", "tail")).toDF(
        "job_id", "table_id", "size", "remaining"
    )
    size = F.col("size")
    remaining = F.col("remaining")
    smaller_set_prefixes = inputs.filter(remaining >= required_overlap(size, size))
    larger_set_prefixes = inputs.filter(
        remaining >= required_overlap(size, size * min_similarity)
    ).toDF("other_job_id", "table_id", "other_size", "other_remaining")
    pair_columns = ["job_id", "other_job_id", "size", "other_size"]
    candidates = (
        join_pairs(larger_set_prefixes, smaller_set_prefixes, ["table_id"])
        .filter("(size, job_id) < (other_size, other_job_id)")
        .filter(
            F.least(remaining, "other_remaining")
            >= required_overlap(size, F.col("other_size"))
        )
        .select(*pair_columns)
        .distinct()
    )
    reads = inputs.select("job_id", "table_id")
    n_shared = F.col("n_shared")
    return (
        join_fanout(candidates, reads, ["job_id"])
        .join(
            reads.toDF("other_job_id", "table_id"),
            ["other_job_id", "table_id"],
            "left_semi",
        )
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("n_shared"))
        .select(
            F.least("job_id", "other_job_id").alias("job_a"),
            F.greatest("job_id", "other_job_id").alias("job_b"),
            n_shared,
            (size + F.col("other_size") - n_shared).alias("n_union"),
        )
        .withColumn("similarity", n_shared / F.col("n_union"))
        .filter((n_shared >= min_shared) & (F.col("similarity") >= min_similarity))
    )


def co_read_table_sets(
    mapping: DataFrame, min_jobs: int = 3, max_size: int = 4
) -> DataFrame:
    """Find all sets of 2 to ``max_size`` tables read together by at least ``min_jobs`` jobs.

    Itemsets are extended one table at a time, and only from frequent itemsets read by the same job
    (Zaki's Eclat, 2000). MLlib's FP-growth has no itemset size limit: three jobs with the same
    thirty inputs would make it enumerate a billion itemsets.
    """
    occurrences = materialize(
        _inputs(mapping)
        .filter(F.col("n_readers") >= min_jobs)
        .select(
            "job_id",
            F.array().cast("array<bigint>").alias("stem"),
            "table_id",
            "n_readers",
        )
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidates = with_group_totals(
            materialize(_extend_itemsets(occurrences, min_jobs)),
            ["stem", "table_id"],
            n_jobs=F.count("*"),
        )
        frequent_itemsets = materialize(candidates.filter(F.col("n_jobs") >= min_jobs))
        levels.append(frequent_itemsets)
        occurrences = frequent_itemsets.drop("n_jobs")
    table_ids = F.sort_array(F.array_append("stem", F.col("table_id")))
    return (
        reduce(DataFrame.unionByName, levels)
        .select(
            table_ids.alias("table_ids"), F.size(table_ids).alias("set_size"), "n_jobs"
        )
        .distinct()
    )


def _extend_itemsets(occurrences: DataFrame, min_jobs: int) -> DataFrame:
    """Generate candidates by joining a job's itemsets that differ only in their last table.

    Each occurrence records that ``job_id`` reads the tables in the prefix ``stem`` plus
    ``table_id``. An itemset read only by the ``min_jobs - 1`` jobs with the most itemsets can't
    reach minimum support. Those heavy jobs, such as a backup that reads everything, therefore skip
    the self-join and are only matched against candidates generated by other jobs.
    """
    itemset_counts = (
        occurrences.groupBy("job_id").count().orderBy(F.desc("count"), "job_id")
    )
    is_heavy_job = F.col("job_id").isin(
        [job_id for job_id, _ in itemset_counts.take(min_jobs - 1)]
    )
    extensions = occurrences.withColumnsRenamed(
        {"table_id": "next_id", "n_readers": "next_readers"}
    )
    pairs = join_pairs(
        occurrences.filter(~is_heavy_job), extensions, ["job_id", "stem"]
    ).filter("(n_readers, table_id) < (next_readers, next_id)")
    candidates = pairs.select("stem", "table_id", "next_id").distinct()
    heavy_job_pairs = join_lookup(
        candidates, occurrences.filter(is_heavy_job), ["stem", "table_id"]
    ).join(extensions, ["job_id", "stem", "next_id"])
    return pairs.unionByName(heavy_job_pairs).select(
        "job_id",
        F.array_append("stem", F.col("table_id")).alias("stem"),
        F.col("next_id").alias("table_id"),
        F.col("next_readers").alias("n_readers"),
    )
