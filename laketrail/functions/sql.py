"""The parsing rules as SQL functions, for ad hoc queries on the log tables.

Their bodies are SQL, which Spark inlines into the calling query, so no row goes through Python.
"""

from pyspark.sql import DataFrame, SparkSession

from laketrail.functions.requests import (
    CLUSTER_ID_PATTERN,
    PLATFORM_AGENT,
    READ_OPERATION,
)
from laketrail.functions.times import OFFSET_PATTERN, TIME_PATTERN
from laketrail.functions.uris import SCHEME_PATTERN, TABLE_MARKERS

_BEFORE_MARKER_CASES = " ".join(
    f"WHEN contains(text, '{marker}') THEN substring_index(text, '{marker}', 1)"
    for marker in TABLE_MARKERS
)

# Each function takes one string argument, ``text``, and may call functions defined before it.
SQL_FUNCTIONS = {
    "parse_cluster_id": f"regexp_substr(text, '{CLUSTER_ID_PATTERN}')",
    "parse_storage_account": f"regexp_extract(text, '^{SCHEME_PATTERN}([^./?#]*)')",
    "parse_file_path": (
        f"regexp_extract(text, '^(?:{SCHEME_PATTERN}[^/?#]*)?((?:[^?#]*/)?[^?#;]*)')"
    ),
    "parse_storage_container": "nullif(split_part(parse_file_path(text), '/', 2), '')",
    "table_path_of_file": f"regexp_extract(CASE {_BEFORE_MARKER_CASES} END, '(?s)^[^/]*/[^/]*/(.*)/')",
    "parse_table_path": "table_path_of_file(parse_file_path(text))",
    "parse_event_time": (
        f"CASE WHEN text RLIKE r'{TIME_PATTERN}' THEN convert_timezone("
        f"'UTC' || regexp_extract(text, r'{OFFSET_PATTERN}'), 'UTC',"
        " try_cast(text AS timestamp_ntz)) END"
    ),
}

PARSED_READS_SQL = """
    WITH requests AS (
        SELECT time, category, operationName AS operation_name, uri,
            properties.clientRequestId AS request_id, properties.userAgentHeader AS user_agent
        FROM IDENTIFIER(:log_table)
    )
    SELECT parse_event_time(time) AS event_time, category, operation_name,
        substring_index(request_id, '--', 1) AS cluster_id_prefix, uri,
        parse_storage_account(uri) AS storage_account,
        parse_storage_container(uri) AS storage_container, parse_table_path(uri) AS table_path
    FROM requests
    WHERE operation_name = :operation AND contains(lower(user_agent), :agent)
        AND parse_cluster_id(request_id) IS NOT NULL
"""


def register_functions(spark: SparkSession) -> None:
    """Register ``SQL_FUNCTIONS`` as temporary functions in the session."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURN {body}"
        )


def parsed_reads(spark: SparkSession, log_table: str) -> DataFrame:
    """Return cluster file reads from a log table or view, parsed with the SQL functions."""
    register_functions(spark)
    params = {
        "log_table": log_table,
        "operation": READ_OPERATION,
        "agent": PLATFORM_AGENT,
    }
    return spark.sql(PARSED_READS_SQL, params)
