"""Attribute requests to principals using the JSON string in ``identity``.

The string is identical for all requests made with the same token, so rows are grouped by it first
and the JSON is parsed once per group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.functions import requests
from laketrail.functions.aggregates import sum_if
from laketrail.functions.json_text import parse_object_permissive
from laketrail.functions.locations import LOCATION_KEY
from laketrail.operators.inventory import join_tables_by_location
from laketrail.operators.logs import field, parsed_access
from laketrail.operators.mapping import join_jobs_by_cluster
from laketrail.relational.projection import compute_once
from laketrail.sources.schemas import IDENTITY_SCHEMA


def parse_identity() -> Column:
    """Parse ``identity`` into a struct, or null if it is not a JSON object."""
    return parse_object_permissive(F.col("identity"), IDENTITY_SCHEMA)


def identity_authorizations(logs: DataFrame) -> DataFrame:
    """Return the count and latest time of grants and denials per principal, action and role."""
    by_identity = logs.groupBy("identity").agg(
        F.count("*").alias("n_rows"), F.max(field("event_time")).alias("last_seen")
    )
    return (
        compute_once(by_identity, caller=parse_identity())
        .withColumn("decision", F.explode("caller.authorization"))
        .withColumn("principal", F.explode("decision.principals"))
        .filter(F.col("principal").isNotNull())
        .groupBy(
            F.col("caller.type").alias("identity_type"),
            F.col("principal.id").alias("principal_id"),
            F.col("principal.type").alias("principal_type"),
            F.col("decision.action").alias("action"),
            F.col("decision.result").alias("result"),
            F.col("decision.roleDefinitionId").alias("role_definition_id"),
        )
        .agg(F.sum("n_rows").alias("n_entries"), F.max("last_seen").alias("last_seen"))
    )


def principal_table_grants(logs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Infer the privileges each principal needs on each table from its observed access."""
    status = F.col("status_code")
    by_identity = (
        parsed_access(
            logs, "identity", *LOCATION_KEY, "access_mode", "status_code", "event_time"
        )
        .groupBy("identity", *LOCATION_KEY)
        .agg(
            F.count_if(requests.is_read() & requests.is_success(status)).alias(
                "n_read"
            ),
            F.count_if(requests.is_write() & requests.is_success(status)).alias(
                "n_written"
            ),
            F.count_if(requests.is_access_denied(status)).alias("n_denied"),
            F.max("event_time").alias("last_access"),
        )
    )
    return (
        join_tables_by_location(_with_principal(by_identity), inventory)
        .groupBy("principal_id", "table_id")
        .agg(
            (F.sum("n_read") > 0).alias("needs_read"),
            (F.sum("n_written") > 0).alias("needs_write"),
            F.sum("n_denied").alias("n_denied"),
            F.max("last_access").alias("last_access"),
        )
    )


def job_principals(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the principals that each job's clusters used to read and write table files."""
    by_identity = (
        parsed_access(logs, "identity", "cluster_id", "access_mode", "event_time")
        .groupBy("identity", "cluster_id", "access_mode")
        .agg(F.count("*").alias("n_events"), F.max("event_time").alias("last_access"))
    )
    return (
        join_jobs_by_cluster(_with_principal(by_identity), runs)
        .groupBy("job_id", "principal_id")
        .agg(
            sum_if(requests.is_read(), "n_events").alias("n_reads"),
            sum_if(requests.is_write(), "n_events").alias("n_writes"),
            F.max("last_access").alias("last_access"),
        )
    )


def _with_principal(df: DataFrame) -> DataFrame:
    """Replace ``identity`` with the requester's ``principal_id``, dropping rows without one."""
    principals = compute_once(
        df, principal_id=parse_identity()["requester"]["objectId"]
    )
    return principals.filter(F.col("principal_id") != "").drop("identity")
