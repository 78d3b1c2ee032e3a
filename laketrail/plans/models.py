"""Model-based reports that use the logs to infer information missing from the lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from laketrail.learning import (
    anomalies,
    cluster_kinds,
    job_guess,
    segments,
    table_roots,
)
from laketrail.operators import mapping, table_activity
from laketrail.plans import lookups
from laketrail.plans.tables import Source, TableReader


def orphan_cluster_job_guess(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the job for clusters with no recorded run, and for holdout clusters as validation."""
    return job_guess.predict_jobs(*TableReader(spark, source).lineage)


def cluster_kind_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Score how closely each cluster resembles a job cluster to detect unlisted scheduled jobs."""
    reader = TableReader(spark, source)
    return cluster_kinds.classify_clusters(reader.logs, reader.runs)


def table_usage_segments(
    spark: SparkSession, source: Source, n_segments: int = 5
) -> DataFrame:
    """Segment active tables by usage pattern so that each segment can use one upgrade procedure."""
    profile = table_activity.table_usage_profile(*TableReader(spark, source).lineage)
    return segments.segment_tables(profile, n_segments)


def run_volume_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Detect runs with traffic far from their job's baseline, to avoid treating them as typical."""
    return anomalies.detect_run_volume_anomalies(
        mapping.run_table_map(*TableReader(spark, source).lineage)
    )


def table_root_discovery(
    spark: SparkSession, source: Source, hide_every: int | None = 5
) -> DataFrame:
    """Predict root directories for unregistered tables, and for holdout tables as validation."""
    resolved_locations = lookups.resolved_locations(spark, source)
    return table_roots.discover_roots(
        TableReader(spark, source).logs, resolved_locations, hide_every
    )
