"""End-to-end jobs from raw feeds to results. Each is safe to rerun if interrupted at any stage."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from laketrail.operators import upgrade
from laketrail.operators.access_times import file_access_times
from laketrail.operators.coverage import lookup_table_checks, non_job_table_clients
from laketrail.operators.inventory import resolved_locations
from laketrail.operators.logs import (
    as_feed,
    cluster_id_coverage,
    union_feeds,
    platform_requests_since,
)
from laketrail.operators.mapping import DEPENDENCY_KEY, job_table_map
from laketrail.sources.feeds import Feed
from laketrail.sources.inputs import Inputs
from laketrail.sources.scratch import materialize
from laketrail.sources.warehouse import CatalogTable, Warehouse
from laketrail.streaming.ingest import ingest, read_log_snapshot

logger = logging.getLogger(__name__)


class JobResult(NamedTuple):
    """A job's output DataFrame and the collected results of its data quality checks."""

    rows: DataFrame
    checks: list[Row]


class PlanTables(NamedTuple):
    """The three output tables of the planning job."""

    mapping: CatalogTable
    job_waves: CatalogTable
    table_plan: CatalogTable

    @classmethod
    def of(cls, warehouse: Warehouse) -> "PlanTables":
        """Return the output tables in ``warehouse``, using the default names."""
        names = "job_table_map", "job_upgrade_waves", "table_upgrade_plan"
        return cls(*map(warehouse.table, names))


def run_access_times_job(
    spark: SparkSession, feeds: Sequence[Feed], since: str
) -> JobResult:
    """Ingest new log files, check cluster ID coverage of reads, and list each file's access times.

    Both queries prune the date partitions before ``since``.
    """
    ingest(spark, feeds)
    read_logs = read_log_snapshot(spark, feeds, "read")
    write_logs = read_log_snapshot(spark, feeds, "write")
    recent_reads = platform_requests_since(as_feed(read_logs, "read"), since)
    checks = cluster_id_coverage(recent_reads).collect()
    for _, n_requests, n_with_cluster in checks:
        logger.info(
            "%d of %d platform reads carry a cluster id", n_with_cluster, n_requests
        )
    return JobResult(file_access_times(read_logs, write_logs, since), checks)


def run_mapping_job(
    spark: SparkSession, feeds: Sequence[Feed], lookups: Inputs, output: CatalogTable
) -> JobResult:
    """Ingest new log files, check the job runs and inventory, and publish the mapping."""
    mapping_inputs, checks = _load_and_check_inputs(spark, feeds, lookups)
    return JobResult(output.publish(job_table_map(*mapping_inputs)), checks)


def run_planning_job(
    spark: SparkSession, feeds: Sequence[Feed], lookups: Inputs, outputs: PlanTables
) -> JobResult:
    """Run the ``run_mapping_job`` steps, publish the job waves and table plan, and return the plan.

    All three outputs use the same log snapshot and are materialized before any is published.
    """
    (logs, runs, inventory), checks = _load_and_check_inputs(spark, feeds, lookups)
    mapping = materialize(job_table_map(logs, runs, inventory))
    dependencies = mapping.select(*DEPENDENCY_KEY)
    waves = materialize(upgrade.job_upgrade_waves(dependencies))
    resolved_inventory = materialize(
        resolved_locations(inventory, lookups.table(spark, "mount_points"))
    )
    non_job_clients = non_job_table_clients(logs, runs, inventory)
    readiness = upgrade.upgrade_readiness(
        dependencies, resolved_inventory, non_job_clients
    )
    plan = materialize(
        upgrade.table_upgrade_plan(dependencies, waves, readiness, inventory)
    )
    outputs.mapping.publish(mapping)
    outputs.job_waves.publish(waves)
    return JobResult(outputs.table_plan.publish(plan), checks)


def _load_and_check_inputs(
    spark: SparkSession, feeds: Sequence[Feed], lookups: Inputs
) -> tuple[tuple[DataFrame, DataFrame, DataFrame], list[Row]]:
    """Ingest new files and return the logs, job runs and inventory, plus lookup table checks."""
    ingest(spark, feeds)
    runs = lookups.table(spark, "job_runs")
    inventory = lookups.table(spark, "metastore_inventory")
    checks = lookup_table_checks(runs, inventory).collect()
    for check in checks:
        level = logging.WARNING if check.n_found else logging.INFO
        logger.log(level, "%s: %d of %d", check.defect, check.n_found, check.n_checked)
    logs = union_feeds(
        read_log_snapshot(spark, feeds, "read"),
        read_log_snapshot(spark, feeds, "write"),
    )
    return (logs, runs, inventory), checks
