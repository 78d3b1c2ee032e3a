"""Classify clusters as job or interactive clusters from their storage access patterns."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.functions import requests, times
from laketrail.learning import UNLIMITED
from laketrail.operators.logs import field
from laketrail.operators.runs import listed_clusters
from laketrail.relational.joins import flag_matches
from laketrail.relational.projection import compute_once
from laketrail.sources.scratch import materialize_with_metrics

# Training stops when the loss decreases by less than this fraction of the initial loss.
TOLERANCE = 1e-4

logger = logging.getLogger(__name__)


def classify_clusters(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Predict from each platform cluster's behaviour the probability that it appears in ``runs``.

    An unlisted cluster with a high probability is likely a job missing from the run listing.
    Clusters whose id ends in a digit are held out of training for evaluation.
    """
    features = build_cluster_features(logs)
    labelled = flag_matches(
        features, listed_clusters(runs), ["cluster_id"], "is_listed"
    )
    is_training = ~F.col("held_out")
    clusters, class_counts = materialize_with_metrics(
        labelled.withColumn("held_out", F.col("cluster_id").rlike(r"[0-9]\z")),
        listed=F.count_if(is_training & F.col("is_listed")),
        unlisted=F.count_if(is_training & ~F.col("is_listed")),
    )
    if class_counts["listed"] and class_counts["unlisted"]:
        probability = _fit_logistic_regression(
            clusters.filter(is_training), features.drop("cluster_id").columns
        )
    else:
        probability = F.lit(
            (class_counts["listed"] + 1)
            / (class_counts["listed"] + class_counts["unlisted"] + 2)
        )
    return clusters.select(
        "cluster_id", "is_listed", "held_out", probability.alias("job_probability")
    )


def build_cluster_features(logs: DataFrame) -> DataFrame:
    """Compute numeric features for each cluster in a single aggregation with fixed-size state.

    Job clusters tend to be short-lived, write data and run under a service identity at any hour.
    Interactive clusters tend to be long-lived, and list and read files as a named user on weekdays.
    """

    def fraction_where(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    event_time = F.col("event_time")
    operation = field("operation_name")
    lifetime = F.coalesce(
        times.seconds_between(F.min(event_time), F.max(event_time)), F.lit(0)
    )
    features = {
        "log_requests": F.log(F.count("*")),
        "sparseness": 1 / F.count("*"),
        "log_minutes": F.log1p(lifetime / 60),
        "log_days": F.log1p(lifetime / 86400),
        "writes": fraction_where(F.col("feed") == "write"),
        "ever_writes": F.max(F.col("feed") == "write").cast("double"),
        "file_reads": fraction_where(operation == requests.READ_OPERATION),
        "listings": fraction_where(operation.startswith("List")),
        "failures": fraction_where(requests.is_failure(field("status_code"))),
        "as_person": fraction_where(F.col("identity").contains('"upn"')),
        "daytime": fraction_where(F.hour(event_time).between(7, 18)),
        "weekdays": fraction_where(F.weekday(event_time.cast("date")) < 5),
    }
    platform_logs = compute_once(
        logs.filter(field("is_platform")),
        cluster_id=field("cluster_id"),
        event_time=field("event_time"),
    )
    return (
        platform_logs.filter(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(*[feature.alias(name) for name, feature in features.items()])
    )


def _fit_logistic_regression(training_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    Weights are rounded to six decimals because their lowest bits depend on task completion order.
    """
    vectors = training_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col("is_listed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.02, maxIter=UNLIMITED, tol=TOLERANCE).fit(
        vectors
    )
    # Check convergence, since the optimiser also stops silently when its line search fails.
    losses = model.summary.objectiveHistory
    if len(losses) > 1 and losses[-2] - losses[-1] > TOLERANCE * losses[0]:
        logger.warning(
            "the fit ended while its loss still fell, from %g to %g", *losses[-2:]
        )
    weights = model.coefficients.toArray().round(6).tolist()
    margin = sum(
        (F.col(name) * weight for name, weight in zip(feature_cols, weights)),
        F.lit(0.0),
    )
    return 1 / (1 + F.exp(-margin - round(model.intercept, 6)))
