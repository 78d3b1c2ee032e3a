"""Alerts for dependencies that appear in incoming logs but are missing from the upgrade plan."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laketrail.functions.locations import LOCATION_KEY
from laketrail.operators.feed_lines import ACCESS_RECORD_SCHEMA, parse_valid_records
from laketrail.operators.inventory import join_tables_by_location
from laketrail.operators.logs import parsed_access
from laketrail.operators.mapping import DEPENDENCY_KEY, join_jobs_by_cluster
from laketrail.relational.joins import flag_matches
from laketrail.sources.stores import AppendOnlyTable
from laketrail.streaming import runner

_ALERTS_SCHEMA = """
    job_id bigint, table_id bigint, access_mode string, job_is_new boolean, evidence_uri string
"""


class DependencyAlerts:
    """An append-only table with one alert per unknown (job, table, access mode) dependency.

    New alerts are deduplicated against the table itself, so a restart does not repeat them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._alerts = AppendOnlyTable(spark, f"{location}/alerts", _ALERTS_SCHEMA)
        self._checkpoint = f"{location}/checkpoint"

    def read(self) -> DataFrame:
        """Return all alerts, each with a flag for unknown jobs and a sample URI as evidence."""
        return self._alerts.read()

    def start(
        self,
        lines: DataFrame,
        known_mapping: DataFrame,
        runs: DataFrame,
        inventory: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a query that checks a ``line_text`` stream against the stored ``known_mapping``."""
        records = parse_valid_records(lines, ACCESS_RECORD_SCHEMA)
        events = parsed_access(
            records, "cluster_id", "access_mode", "uri", *LOCATION_KEY
        )
        write_batch = partial(self._store, known_mapping, runs, inventory)
        return runner.start(events, self._checkpoint, write_batch, every)

    def _store(
        self,
        known_mapping: DataFrame,
        runs: DataFrame,
        inventory: DataFrame,
        label: str,
        events: DataFrame,
    ) -> None:
        sample_uri = F.min("uri").alias("uri")
        usage = events.groupBy("cluster_id", "access_mode", *LOCATION_KEY).agg(
            sample_uri
        )
        new_dependencies = (
            join_jobs_by_cluster(join_tables_by_location(usage, inventory), runs)
            .groupBy(*DEPENDENCY_KEY)
            .agg(F.min("uri").alias("evidence_uri"))
            .join(known_mapping, DEPENDENCY_KEY, "left_anti")
            .join(self._alerts.read(), DEPENDENCY_KEY, "left_anti")
        )
        alerts = flag_matches(
            new_dependencies, known_mapping, ["job_id"], "job_is_known"
        ).select(
            *DEPENDENCY_KEY,
            (~F.col("job_is_known")).alias("job_is_new"),
            "evidence_uri",
        )
        self._alerts.add(label, alerts)
