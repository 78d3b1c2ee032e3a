"""Compare alternative rules for extracting table paths and cluster ids from the logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.functions import uris
from laketrail.functions.aggregates import sum_if
from laketrail.functions.locations import LOCATION_KEY
from laketrail.operators.inventory import matchable_tables
from laketrail.operators.logs import field, requests_with_location, select_typed
from laketrail.operators.runs import run_cluster_id
from laketrail.relational.joins import flag_matches


def _distinct_uris(logs: DataFrame) -> DataFrame:
    return logs.select("uri").filter(F.col("uri").isNotNull()).distinct()


def uri_parts(logs: DataFrame) -> DataFrame:
    """Parse distinct URIs into account, container and table path using the marker rule."""
    return requests_with_location(_distinct_uris(logs)).select("uri", *LOCATION_KEY)


def uri_parts_by_pattern(logs: DataFrame) -> DataFrame:
    """Parse distinct URIs into account, container, file key and table path by the pattern rule."""
    return _distinct_uris(logs).withColumns(uris.parts_by_pattern(F.col("uri")))


def path_rule_disagreements(logs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Report table paths where the two rules disagree, flagging those found in the metastore."""
    pattern_path = uris.parts_by_pattern(F.col("uri"))["table_path"]
    container_key = ["storage_account", "storage_container"]
    report = (
        requests_with_location(_distinct_uris(logs), pattern_path=pattern_path)
        .withColumn("marker_path", F.coalesce("table_path", F.lit("")))
        .filter(F.col("marker_path") != F.col("pattern_path"))
        .groupBy(*container_key, "marker_path", "pattern_path")
        .agg(F.count("*").alias("n_uris"))
    )
    output_columns = [*report.columns, "marker_registered", "pattern_registered"]
    tables = matchable_tables(inventory)
    for rule in ("marker", "pattern"):
        registered_paths = tables.withColumnRenamed("table_path", f"{rule}_path")
        report = flag_matches(
            report,
            registered_paths,
            [*container_key, f"{rule}_path"],
            f"{rule}_registered",
        )
    return report.select(*output_columns)


def cluster_rule_agreement(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Count how often the pattern and prefix cluster ids agree and match a cluster in ``runs``."""
    id_counts = (
        select_typed(
            logs.filter(field("is_platform")), "feed", "cluster_id", "cluster_id_prefix"
        )
        .toDF("feed", "pattern", "prefix")
        .groupBy("feed", "pattern", "prefix")
        .count()
    )
    listed_counts = []
    for rule in ("pattern", "prefix"):
        id_counts = flag_matches(
            id_counts,
            runs.select(run_cluster_id().alias(rule)),
            [rule],
            f"{rule}_listed",
        )
        listed_counts.append(
            sum_if(F.col(f"{rule}_listed"), "count").alias(f"n_{rule}_listed")
        )
    match_status = (
        F.when(F.col("prefix").isNull(), "no_request_id")
        .when(F.col("pattern").isNull(), "no_pattern")
        .when(F.col("pattern") == F.col("prefix"), "agree")
        .otherwise("differ")
    )
    return id_counts.groupBy("feed", match_status.alias("verdict")).agg(
        F.sum("count").alias("n_rows"), *listed_counts
    )
