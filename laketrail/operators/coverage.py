"""Coverage reports on what the mapping misses and why, for assessing its reliability."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laketrail.functions import requests
from laketrail.functions.aggregates import sum_if
from laketrail.functions.locations import LOCATION_KEY
from laketrail.functions.requests import is_read, is_write
from laketrail.operators import runs as listing
from laketrail.operators.inventory import (
    TABLE_NAME_COLUMNS,
    inventory_locations,
    matchable_tables,
    join_tables_by_location,
)
from laketrail.operators.logs import requests_with_location, parsed_access
from laketrail.operators.mapping import location_usage, join_jobs_by_cluster
from laketrail.relational.joins import flag_matches, join_lookup
from laketrail.sources.scratch import materialize


def attribution_funnel(
    logs: DataFrame, runs: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Count each feed's rows by the first mapping check they fail, or as ``mapped``."""
    drop_reason = (
        F.when(~F.col("is_platform"), "other_client")
        .when(F.col("cluster_id").isNull(), "no_cluster_id")
        .when(requests.access_mode(F.col("operation_name")).isNull(), "other_operation")
        .when(F.col("table_path").isNull(), "no_table_path")
    )
    # Null the join keys of rows that fail before the joins, so they aggregate into a few groups.
    join_keys = [
        F.when(F.col("lost_at").isNull(), F.col(name)).alias(name)
        for name in ("cluster_id", *LOCATION_KEY)
    ]
    request_counts = (
        requests_with_location(
            logs, "feed", "is_platform", "cluster_id", "operation_name"
        )
        .withColumn("lost_at", drop_reason)
        .groupBy("feed", "lost_at", *join_keys)
        .count()
    )
    outcome = F.coalesce(
        "lost_at",
        F.when(~F.col("has_job"), "no_job").when(~F.col("has_table"), "no_table"),
        F.lit("mapped"),
    )
    return (
        _with_match_flags(request_counts, runs, inventory)
        .groupBy("feed", outcome.alias("outcome"))
        .agg(F.sum("count").alias("n_rows"))
        .withColumn(
            "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("feed"))
        )
    )


def unmapped_events(
    logs: DataFrame, runs: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return parsed access events that are missing a job match, a table match or both."""
    output_cols = ["event_time", "cluster_id", "access_mode", "uri"]
    return (
        _with_match_flags(
            parsed_access(logs, *output_cols, *LOCATION_KEY), runs, inventory
        )
        .filter(~(F.col("has_job") & F.col("has_table")))
        .select(*output_cols, "table_path", "has_job", "has_table")
    )


def _with_match_flags(
    events: DataFrame, runs: DataFrame, inventory: DataFrame
) -> DataFrame:
    flagged = flag_matches(
        events, listing.job_clusters(runs), ["cluster_id"], "has_job"
    )
    return flag_matches(flagged, matchable_tables(inventory), LOCATION_KEY, "has_table")


def untouched_tables(
    logs: DataFrame, inventory: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return tables with no logged cluster access, and whether the logs could have captured any."""
    accessed_locations = parsed_access(logs, *LOCATION_KEY)
    monitored_accounts = accounts.select(F.col("account_name").alias("storage_account"))
    tables = flag_matches(
        inventory_locations(inventory), accessed_locations, LOCATION_KEY, "used"
    )
    tables = flag_matches(tables, monitored_accounts, ["storage_account"], "monitored")
    reason = (
        F.when(F.coalesce("location", F.lit("")) == "", "no_location")
        .when(~F.col("matchable"), "unmatchable_location")
        .when(~F.col("monitored"), "unmonitored_account")
        .otherwise("no_matched_access")
    )
    unmatched = tables.filter(~(F.col("matchable") & F.col("used")))
    return unmatched.select(
        "table_id", *TABLE_NAME_COLUMNS, "location", reason.alias("reason")
    )


def unregistered_paths(
    logs: DataFrame, runs: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return paths that clusters access as tables but that aren't registered in the metastore."""
    folders = location_usage(logs).filter(
        (F.col("table_path") != "") & F.col("storage_container").isNotNull()
    )
    tables = matchable_tables(inventory)
    usage = materialize(join_lookup(folders, tables, LOCATION_KEY, "left_anti"))
    access_stats = usage.groupBy(*LOCATION_KEY).agg(
        sum_if(is_read(), "n_events").alias("n_reads"),
        sum_if(is_write(), "n_events").alias("n_writes"),
        F.max("last_access").alias("last_access"),
    )
    n_jobs = F.count_distinct("job_id").alias("n_jobs")
    job_counts = join_jobs_by_cluster(usage, runs).groupBy(*LOCATION_KEY).agg(n_jobs)
    return (
        access_stats.join(job_counts, LOCATION_KEY, "left")
        .fillna({"n_jobs": 0})
        .select(*LOCATION_KEY, "n_reads", "n_writes", "n_jobs", "last_access")
    )


def jobs_without_lineage(
    logs: DataFrame, runs: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return jobs in ``runs`` that are missing from the mapping, with the first check they fail."""
    cluster_locations = parsed_access(logs, "cluster_id", *LOCATION_KEY).distinct()
    active_clusters = (
        flag_matches(
            cluster_locations, matchable_tables(inventory), LOCATION_KEY, "has_table"
        )
        .groupBy("cluster_id")
        .agg(F.max("has_table").alias("has_table"))
    )
    job_runs = runs.filter(F.col("job_id").isNotNull()).select(
        "job_id",
        "run_id",
        "start_time",
        F.coalesce(listing.is_successful(), F.lit(False)).alias("successful"),
        F.when(listing.is_successful(), listing.run_cluster_id()).alias("cluster_id"),
    )
    reason = (
        F.when(~F.max("successful"), "never_succeeded")
        .when(F.count("cluster_id") == 0, "no_cluster_id")
        .when(F.count("has_table") == 0, "no_access_events")
        .when(~F.max("has_table"), "no_table_match")
    )
    return (
        join_lookup(job_runs, active_clusters, ["cluster_id"], "left")
        .groupBy("job_id")
        .agg(
            F.count_distinct("run_id").alias("n_runs"),
            F.max("start_time").alias("last_start"),
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def shared_clusters(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return clusters on which multiple jobs succeeded, with their access event counts."""
    multi_job_clusters = (
        listing.job_clusters(runs, "run_id")
        .groupBy("cluster_id")
        .agg(
            F.sort_array(F.collect_set("job_id")).alias("job_ids"),
            F.count_distinct("run_id").alias("n_runs"),
        )
        .filter(F.size("job_ids") > 1)
    )
    n_events = F.count("*").alias("n_events")
    event_counts = parsed_access(logs, "cluster_id").groupBy("cluster_id").agg(n_events)
    return multi_job_clusters.join(event_counts, "cluster_id", "left").fillna(
        {"n_events": 0}
    )


def non_job_table_clients(
    logs: DataFrame, runs: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return each table's external clients (by product name) and clusters with no listed run."""
    is_platform = F.col("is_platform")
    product = F.substring_index(F.coalesce("user_agent", F.lit("")), "/", 1)
    client = F.when(is_platform, F.col("cluster_id")).otherwise(product)
    client_kind = F.when(is_platform, "unlisted_cluster").otherwise("external")
    fields = ["feed", "is_platform", "cluster_id", "user_agent", "event_time"]
    clients = (
        requests_with_location(logs, *fields, client=client)
        .filter((F.col("table_path") != "") & F.col("client").isNotNull())
        .groupBy(*LOCATION_KEY, "feed", client_kind.alias("client_kind"), "client")
        .agg(F.count("*").alias("n_requests"), F.max("event_time").alias("last_access"))
    )
    known_clusters = listing.listed_clusters(runs).select(
        F.lit("unlisted_cluster").alias("client_kind"),
        F.col("cluster_id").alias("client"),
    )
    non_job_clients = join_lookup(
        clients, known_clusters, ["client_kind", "client"], "left_anti"
    )
    return join_tables_by_location(non_job_clients, inventory).select(
        "table_id", "client_kind", "client", "feed", "n_requests", "last_access"
    )


def lineage_discovery_curve(mapping: DataFrame) -> DataFrame:
    """Count new and cumulative dependencies per day. A plateau means enough logs are loaded."""
    # Unpartitioned windows are safe here because there is only one row per calendar day.
    running_window = Window.orderBy("discovery_date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        mapping.filter(F.col("first_access").isNotNull())
        .groupBy(F.col("first_access").cast("date").alias("discovery_date"))
        .agg(F.count("*").alias("n_new"))
        .withColumn("n_known", F.sum("n_new").over(running_window))
        .withColumn("share_known", F.col("n_known") / F.sum("n_new").over(full_window))
    )


def lookup_table_checks(runs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count the run and inventory rows that the mapping can't use, by data quality defect."""
    tables = inventory_locations(inventory)
    successful_runs = listing.successful_runs(runs)
    has_location = F.coalesce("location", F.lit("")) != ""
    checks = [
        (tables, "table_without_location", ~has_location),
        (tables, "location_does_not_parse", has_location & ~F.col("matchable")),
        (
            successful_runs,
            "successful_run_without_cluster_id",
            F.col("cluster_id").isNull(),
        ),
        (successful_runs, "successful_run_without_job_id", F.col("job_id").isNull()),
    ]
    results = [
        df.agg(
            F.lit(name).alias("defect"),
            F.count("*").alias("n_checked"),
            F.count_if(has_defect).alias("n_found"),
        )
        for df, name, has_defect in checks
    ]
    return reduce(DataFrame.unionByName, results)
