"""Completeness, timeliness and data quality checks for the loaded logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laketrail.functions import log_files, paths, times, uris
from laketrail.functions.aggregates import sum_if
from laketrail.functions.json_text import is_json_object
from laketrail.operators.logs import field, select_typed
from laketrail.relational.projection import compute_once
from laketrail.sources.feeds import feed_addresses
from laketrail.sources.scratch import materialize


def feed_coverage(
    logs: DataFrame, accounts: DataFrame, endpoint_suffix: str | None = None
) -> DataFrame:
    """Return each monitored account's two feed URLs, with counts of the files and rows loaded."""
    aggregates = F.count("*").alias("n_rows"), F.max("processing_time").alias(
        "last_loaded"
    )
    file_stats = materialize(logs.groupBy("feed", "source_file").agg(*aggregates))
    most_common_suffix = F.mode(
        log_files.extract_endpoint_suffix(F.col("source_file")), deterministic=True
    )
    endpoint_suffix = (
        endpoint_suffix
        or file_stats.agg(most_common_suffix).first()[0]
        or log_files.PUBLIC_ENDPOINT_SUFFIX
    )
    feeds = feed_addresses(accounts, endpoint_suffix)
    # All feed URLs share a suffix, so a file's candidate feed URLs can be derived from its path.
    url_prefixes = paths.prefixes(F.col("source_file"), log_files.FEED_URL_SUFFIX)
    feed_stats = (
        file_stats.withColumn("lead", F.explode(url_prefixes))
        .filter(F.col("lead") != F.col("source_file"))
        .groupBy(
            "feed", F.concat("lead", F.lit(log_files.FEED_URL_SUFFIX)).alias("feed_url")
        )
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_rows").alias("n_rows"),
            F.max("last_loaded").alias("last_loaded"),
        )
    )
    return (
        feeds.join(feed_stats, ["feed", "feed_url"], "left")
        .fillna({"n_files": 0, "n_rows": 0})
        .select(*feeds.columns, "n_files", "n_rows", "last_loaded")
    )


def log_file_lateness(logs: DataFrame) -> DataFrame:
    """Count each log file's events that predate its partition hour, with the maximum lateness."""
    time = F.col("event_time")
    hour = F.col("folder_hour")
    # Rows in an event hour are all late or all on time, so parse the path per hour, not per row.
    event_hours = (
        select_typed(logs, "feed", "source_file", "event_time")
        .groupBy(
            "feed", "source_file", times.truncate_to_hour(time).alias("event_hour")
        )
        .agg(F.count("*").alias("n_rows"), F.min(time).alias("event_time"))
        .withColumn("folder_hour", log_files.folder_hour(F.col("source_file")))
    )
    return event_hours.groupBy("feed", "source_file", hour).agg(
        F.sum("n_rows").alias("n_rows"),
        sum_if(time.isNull(), "n_rows").alias("n_no_time"),
        sum_if(time < hour, "n_rows").alias("n_late"),
        times.seconds_between(F.min(F.when(time < hour, time)), hour).alias(
            "max_late_seconds"
        ),
    )


def feed_hour_gaps(logs: DataFrame) -> DataFrame:
    """Find ranges of missing hours between loaded files, per account and feed."""
    source_file = F.col("source_file")
    files = compute_once(
        logs.select("feed", source_file).distinct(),
        account_name=log_files.extract_monitored_account(source_file),
        hour=log_files.folder_hour(source_file),
    )
    # Deduplicate so each window partition has at most one row per calendar hour.
    hours = (
        files.filter((F.col("account_name") != "") & F.col("hour").isNotNull())
        .select("feed", "account_name", "hour")
        .distinct()
    )
    next_hour = F.lead("hour").over(
        Window.partitionBy("feed", "account_name").orderBy("hour")
    )
    missing_hours = times.seconds_between(F.col("gap_start"), F.col("gap_end")) / 3600
    return (
        hours.select(
            "feed",
            "account_name",
            (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
            next_hour.alias("gap_end"),
        )
        .withColumn("missing_hours", missing_hours.cast("long"))
        .filter(F.col("missing_hours") > 0)
    )


def log_field_quality(logs: DataFrame) -> DataFrame:
    """Count null and unparseable values in the fields that lineage depends on."""
    parsed_fields = {
        "time": field("event_time"),
        "statusCode": field("status_code"),
        "durationMs": field("duration_ms"),
        "responseBodySize": field("response_body_size"),
        "clientRequestId": field("cluster_id"),
        "uri": uris.storage_container(field("file_path")),
    }

    def build_metrics(field_name: str, n_non_null: Column, n_valid: Column) -> Column:
        return F.struct(
            F.lit(field_name).alias("field_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - n_non_null).alias("n_null"),
            (n_non_null - n_valid).alias("n_unusable"),
        )

    # Requests made with the same token share an identity, so group by it and parse once per group.
    n_identities = F.count("identity")
    n_objects = F.when(is_json_object(F.col("identity")), n_identities).otherwise(0)
    metrics = [
        build_metrics(name, F.count(name), F.count(parsed))
        for name, parsed in parsed_fields.items()
    ]
    return (
        logs.groupBy("feed", "identity")
        .agg(
            F.array(*metrics, build_metrics("identity", n_identities, n_objects)).alias(
                "fields"
            )
        )
        .select("feed", F.inline("fields"))
        .groupBy("feed", "field_name")
        .agg(*[F.sum(name).alias(name) for name in ("n_rows", "n_null", "n_unusable")])
    )
