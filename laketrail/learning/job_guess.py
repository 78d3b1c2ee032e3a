"""Predict the job for clusters missing from the run listing.

A cluster's features are the tables it reads, the tables it writes and its start hour. Each job
vector sums the features of the job's known clusters, with rare features weighted higher. The
prediction is the job with the highest cosine similarity to the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.operators.inventory import join_tables_by_location
from laketrail.operators.mapping import location_usage
from laketrail.operators.runs import distinct_job_cluster_pairs, listed_clusters
from laketrail.relational.joins import join_fanout, join_lookup
from laketrail.relational.windows import with_group_totals
from laketrail.sources.scratch import materialize, materialize_with_metrics

# A job needs this many clusters before one of them is held out.
MIN_CLUSTERS_TO_HOLD_OUT = 3

# The start hour is down-weighted: it only needs to distinguish jobs that use the same tables.
HOUR_WEIGHT = 0.5

# Tables in each popularity tier are used by this many times more jobs than in the tier below.
TIER_RATIO = 32

_HOUR_KIND = "HOUR"
_FEATURE_KEY = ["kind", "item"]


def predict_jobs(logs: DataFrame, runs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Predict a job for each ``orphan`` and ``held_out`` cluster, scored by cosine similarity.

    Only jobs that share a table with the cluster qualify. If none does, the prediction is null.
    """
    usage = join_tables_by_location(location_usage(logs), inventory)
    usage = materialize(
        usage.select("cluster_id", "access_mode", "table_id", "first_access")
    )
    start_hours = usage.groupBy("cluster_id").agg(
        F.hour(F.min("first_access")).alias("hour")
    )
    clusters = materialize(_assign_split_roles(start_hours, runs))
    hour_features = clusters.filter(F.col("hour").isNotNull()).select(
        "cluster_id", F.lit(_HOUR_KIND), "hour"
    )
    features = (
        usage.drop("first_access")
        .union(hour_features)
        .toDF("cluster_id", *_FEATURE_KEY)
    )
    features = join_lookup(features, clusters, ["cluster_id"])
    is_training = F.col("cluster_role") == "learning"
    query_features = features.filter(~is_training).select("cluster_id", *_FEATURE_KEY)
    predictions = _find_nearest_jobs(query_features, features.filter(is_training))
    return (
        clusters.filter(~is_training)
        .select("cluster_id", "cluster_role", F.col("job_id").alias("actual_job_id"))
        .join(predictions, "cluster_id", "left")
        .fillna({"confidence": 0.0})
    )


def _assign_split_roles(clusters: DataFrame, runs: DataFrame) -> DataFrame:
    """Split clusters into training, held-out and orphan (unlisted) sets.

    Clusters shared by multiple jobs are dropped. Jobs with enough clusters hold out the highest id.
    """
    labels = (
        distinct_job_cluster_pairs(runs)
        .groupBy("cluster_id")
        .agg(F.when(F.count("*") == 1, F.min("job_id")).alias("job_id"))
        .dropna()
    )
    held_out_id = F.when(F.count("*") >= MIN_CLUSTERS_TO_HOLD_OUT, F.max("cluster_id"))
    role = F.when(F.col("cluster_id") == F.col("last"), "held_out").otherwise(
        "learning"
    )
    labelled = with_group_totals(
        clusters.join(labels, "cluster_id"), ["job_id"], last=held_out_id
    )
    orphans = clusters.join(listed_clusters(runs), "cluster_id", "left_anti")
    return (
        labelled.withColumn("cluster_role", role)
        .drop("last")
        .unionByName(
            orphans.withColumn("cluster_role", F.lit("orphan")),
            allowMissingColumns=True,
        )
    )


def _find_nearest_jobs(
    query_features: DataFrame, training_features: DataFrame
) -> DataFrame:
    """Find each cluster's exact nearest job, avoiding an all-pairs join on popular tables.

    Tables are added tier by tier in descending popularity. After each tier, the best job either
    shares a table in that tier or was already the best before it.
    """
    feature_counts = materialize(
        training_features.groupBy("job_id", *_FEATURE_KEY).count()
    )
    jobs_per_feature = feature_counts.groupBy(*_FEATURE_KEY).agg(
        F.count("*").alias("n_users")
    )
    n_jobs = feature_counts.select("job_id").distinct().count()
    is_table = F.col("kind") != _HOUR_KIND
    # Features unseen in training match no job and get the maximum inverse document frequency.
    idf = F.log1p(n_jobs / F.coalesce("n_users", F.lit(1)))
    weight = F.when(is_table, idf).otherwise(HOUR_WEIGHT * idf)
    table_tier = F.when(is_table, F.floor(F.log(float(TIER_RATIO), "n_users")))
    job_vectors = materialize(
        _build_job_vectors(
            join_lookup(feature_counts, jobs_per_feature, _FEATURE_KEY), weight
        )
    )
    query_vectors = join_lookup(query_features, jobs_per_feature, _FEATURE_KEY, "left")
    query_vectors, metrics = materialize_with_metrics(
        query_vectors.withColumns({"weight": weight, "tier": table_tier}),
        top_tier=F.max("tier"),
    )
    best_jobs = training_features.select("cluster_id", "job_id").limit(0)
    for tier in range(metrics["top_tier"] or 0, -1, -1):
        active_features = query_vectors.filter(~is_table | (F.col("tier") >= tier))
        best_jobs = materialize(
            _select_best_jobs(active_features, tier, best_jobs, job_vectors)
        )
    norms = query_vectors.groupBy("cluster_id").agg(
        F.sqrt(F.sum(F.pow("weight", 2))).alias("length")
    )
    similarity = F.round(F.col("score") / F.col("length"), 8)
    return best_jobs.join(norms, "cluster_id").select(
        "cluster_id",
        F.col("job_id").alias("guessed_job_id"),
        similarity.alias("confidence"),
    )


def _build_job_vectors(feature_counts: DataFrame, weight: Column) -> DataFrame:
    """Build an L2-normalised feature vector per job, with each component in ``share``."""
    value = F.col("count") * weight
    return with_group_totals(
        feature_counts, ["job_id"], length=F.sqrt(F.sum(value * value))
    ).select("job_id", *_FEATURE_KEY, (value / F.col("length")).alias("share"))


def _select_best_jobs(
    features: DataFrame, tier: int, previous_best: DataFrame, job_vectors: DataFrame
) -> DataFrame:
    """Select each cluster's best job from its previous best and jobs sharing a table in ``tier``.

    Clusters with identical features share a hash signature and are scored once, which leaves few
    vectors to score in the popular tiers. Ties are broken by the lowest job id.
    """
    with_signature = with_group_totals(
        features, ["cluster_id"], signature=F.bit_xor(F.xxhash64(*_FEATURE_KEY))
    )
    with_signature = materialize(with_signature)
    clusters = with_signature.select("cluster_id", "signature").distinct()
    query_vectors = with_signature.drop("cluster_id").distinct()
    is_current_tier = F.col("tier").eqNullSafe(tier)
    pair_key = ["signature", "job_id"]
    product = (F.col("weight") * F.col("share")).alias("product")
    tier_matches = join_fanout(
        query_vectors.filter(is_current_tier), job_vectors, _FEATURE_KEY
    ).select(*pair_key, product)
    candidates = tier_matches.select(*pair_key).union(
        previous_best.join(clusters, "cluster_id").select(*pair_key)
    )
    other_features = join_lookup(
        candidates.distinct(), query_vectors.filter(~is_current_tier), ["signature"]
    )
    best_jobs = (
        tier_matches.unionByName(
            other_features.join(job_vectors, ["job_id", *_FEATURE_KEY]).select(
                *pair_key, product
            )
        )
        .groupBy(*pair_key)
        .agg(F.round(F.sum("product"), 9).alias("score"))
        .groupBy("signature")
        .agg(
            F.min_by("job_id", F.struct(-F.col("score"), "job_id")).alias("job_id"),
            F.max("score").alias("score"),
        )
    )
    return join_lookup(clusters, best_jobs, ["signature"]).drop("signature")
