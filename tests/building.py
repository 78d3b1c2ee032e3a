"""Build small input tables for tests. All names, IDs and addresses are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from laketrail.functions.requests import PLATFORM_AGENT
from laketrail.sources.schemas import LOG_TABLE_SCHEMA

HOST = "https://lake.dfs.example.windows.net"
USER_AGENT = f"LakeClient/3.3 {PLATFORM_AGENT.title()}/12.2"

_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us")


def _string_fields(names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names.split(), _TEXT)


def _log_schema() -> pa.Schema:
    """Return the log schema with a numeric ``etag``, so scans fail unless they prune that field."""
    schema = to_arrow_schema(LOG_TABLE_SCHEMA)
    field_types = {
        field.name: field.type for field in schema.field("properties").type
    } | {"etag": _ID}
    properties = pa.field("properties", pa.struct(field_types))
    return schema.set(schema.get_field_index("properties"), properties)


SCHEMAS = {
    "read_logs": _log_schema(),
    "write_logs": _log_schema(),
    "feed_lines": pa.schema(
        {
            "line_id": _ID,
            "delivered_at": _TIME,
            **_string_fields("feed file_path line_text"),
        }
    ),
    "job_runs": pa.schema(
        {
            "run_id": _ID,
            "job_id": _ID,
            "cluster_instance": pa.struct(_string_fields("cluster_id")),
            "state": pa.struct(_string_fields("result_state")),
            "start_time": _TIME,
            "end_time": _TIME,
            **_string_fields(
                "run_name creator_user_name task trigger format workspace"
            ),
            "tasks": pa.list_(pa.struct(_string_fields("task_key cluster_id"))),
        }
    ),
    "metastore_inventory": pa.schema(
        {"table_id": _ID, **_string_fields("database_name table_name Location")}
    ),
    "monitored_accounts": pa.schema(
        _string_fields("account_name subscription_id resource_group log_account")
    ),
    "mount_points": pa.schema(_string_fields("mount_point source_url")),
    "table_filters": pa.schema(_string_fields("name_fragment")),
}


def make_cluster_id(suffix: int | str) -> str:
    """Return a well-formed cluster ID with the given suffix."""
    return f"0607-081500-c{suffix}"


def log_row(
    path: str = "db/t1/part-0.parquet",
    by: int | str = 1,
    time: str | None = "2023-06-07T08:00:00Z",
    operation: str | None = "ReadFile",
    **fields,
) -> dict:
    """Build a log row in which cluster ``by`` accesses ``path`` in the ``raw`` container."""
    return {
        "correlationId": f"{path}-{by}-{time}",
        "operationName": operation,
        "properties": {
            "clientRequestId": f"{make_cluster_id(by)}--1",
            "userAgentHeader": USER_AGENT,
        },
        "statusCode": "200",
        "time": time,
        "uri": f"{HOST}/raw/{path}",
        "source_file": "logs/PT1H.json",
        "processing_time": datetime(2023, 6, 8),
    } | fields


def to_json_line(row: dict) -> str:
    """Serialize a log row as a raw JSON line, omitting the ingestion metadata."""
    source_fields = row.keys() - {"source_file", "processing_time"}
    return json.dumps(
        {name: row[name] for name in sorted(source_fields)}, separators=(",", ":")
    )


def run(
    job_id: int | None, on: int | str, result: str | None = "SUCCESS", **fields
) -> dict:
    """Build a ``job_runs`` row for a run on cluster ``on``."""
    return {
        "run_id": on,
        "job_id": job_id,
        "cluster_instance": {"cluster_id": make_cluster_id(on)},
        "state": {"result_state": result},
    } | fields


def table(table_id: int, path: str | None = None, **fields) -> dict:
    """Build an inventory row for a path in the ``raw`` container (default ``db/t<table_id>``)."""
    folder = f"db/t{table_id}" if path is None else path
    return {
        "table_id": table_id,
        "database_name": "db",
        "table_name": f"t{table_id}",
        "Location": f"abfss://raw@lake.dfs.example.windows.net/{folder}",
    } | fields


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> Path:
    """Append one Parquet file to each input table under ``folder``, empty if no rows are given."""
    for name, schema in SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(list(rows_by_table.get(name, [])), schema)
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return folder


def make_mapping_df(spark: SparkSession, folder: Path, reads, writes) -> DataFrame:
    """Build a Parquet-backed job-to-table mapping from (job_id, table_id) read and write pairs."""
    schema = pa.schema({"job_id": _ID, "table_id": _ID, "access_mode": _TEXT})
    rows = [
        {"job_id": job_id, "table_id": table_id, "access_mode": mode}
        for mode, pairs in (("READ", reads), ("WRITE", writes))
        for job_id, table_id in sorted(set(pairs))
    ]
    file_path = folder / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), file_path)
    return spark.read.parquet(str(file_path))
