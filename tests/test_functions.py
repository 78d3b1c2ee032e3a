"""Test column functions against hand-computed results. Malformed inputs are synthetic."""

from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from laketrail.functions import (
    json_text,
    locations,
    log_files,
    paths,
    requests,
    times,
    uris,
)
from laketrail.functions.sql import register_functions
from laketrail.operators.logs import requests_with_location
from laketrail.sources.schemas import LOG_RECORD_SCHEMA
from tests.building import USER_AGENT, HOST
from tests.comparing import evaluate_column_function, tuples

# Maps the URI suffix after the host to the expected (container, table path).
PATHS = {
    "/raw/db/orders/_delta_log/00000000000000000001.json": ("raw", "db/orders"),
    "/raw/db/orders/part-00000-abc.snappy.parquet": ("raw", "db/orders"),
    "/raw/db/sales/dt%3D2023-06-07/part-0.parquet": ("raw", "db/sales"),
    "/raw/db/sales/dt=2023-06-07/part-0.parquet": ("raw", "db/sales"),
    "/raw/db/sales/a=1/b%3D2/part-0.parquet": ("raw", "db/sales/a=1"),
    "/raw/db/csvs/file.csv": ("raw", "db/csvs"),
    "/raw/part-1/tbl/_delta_log/0.json": ("raw", "part-1/tbl"),
    "/raw/counterpart-x/tbl/f.parquet": ("raw", ""),
    "/raw/db/orders": ("raw", None),
    "/raw/db/orders/_committed_123": ("raw", "db/orders"),
    "": (None, None),
    "/raw/dt=1/x": ("raw", ""),
    "/a=b/x": ("a=b", ""),
    "/raw/db/t/x.parquet?comp=append&v=1": ("raw", "db/t"),
    "/raw/db/t/.part-0.parquet.crc": ("raw", "db/t"),
    "/raw/db/t/data.txt": ("raw", None),
    "/raw/db/t/_delta_log/_last_checkpoint": ("raw", "db/t"),
    "/raw/db/my%20tbl/part-0.parquet": ("raw", "db/my%20tbl"),
    "/raw/db/t;v/part-0.parquet;p=1": ("raw", "db/t;v"),
    "/raw/db/t/x;a=1": ("raw", None),
    ":443/raw/db/t/part-0": ("raw", "db/t"),
    "//raw/db/t/part-0": (None, "raw/db/t"),
    "/räw/größe/表 1/part-é#x=/y": ("räw", "größe/表 1"),
    "?path=/raw/db/t/part-0": (None, None),
}


def _parse_uri(uri):
    path = uris.file_path(uri)
    return F.array(
        uris.storage_account(uri), uris.storage_container(path), uris.table_path(path)
    )


def _values(column_fn):
    return lambda text: F.array(*column_fn(text).values())


CASES = {
    "marker rule": (
        _parse_uri,
        {HOST + path: ("lake", *parts) for path, parts in PATHS.items()}
        | {"a/b/c/d.csv": ("", "b", "c"), "s://part-1/c": ("part-1", "c", None)}
        | {None: (None, None, None)},
    ),
    "pattern rule": (
        _values(uris.parts_by_pattern),
        {
            f"{HOST}/raw/db/t/x.orc?a=b": ("lake", "raw", "db/t/x.orc", "db/t"),
            f"{HOST}/raw/db/t/d=1/x.orc": ("lake", "raw", "db/t/d=1/x.orc", "db/t/d=1"),
            f"{HOST}/raw/t/_delta_log/0.json": (
                "lake",
                "raw",
                "t/_delta_log/0.json",
                "t",
            ),
            "http://lake.blob.example/raw": ("", "raw", "", ""),
        },
    ),
    "table url": (
        uris.table_url_prefix,
        {
            "h/t/d=1/part-0": "h/t/d=1",
            "h/t/_delta_log/part-0": "h/t",
            "h/x.csv": "",
            None: None,
        },
    ),
    "table location": (
        _values(locations.location_parts),
        {
            "abfss://raw@acct1.dfs.core.windows.net/db/t//": ("acct1", "raw", "db/t"),
            "abfss://c@mydfsacct.dfs.core.windows.net/a": ("mydfsacct", "c", "a"),
            "wasbs://c@acct1.blob.core.windows.net/a": ("", "c", "a"),
            "dbfs:/mnt/db/t": ("", "", ""),
            None: (None, None, None),
        },
    ),
    "cluster id": (
        lambda text: F.array(
            requests.cluster_id(text), requests.cluster_id_prefix(text)
        ),
        {
            "0601-123456-abc12--x": ("0601-123456-abc12", "0601-123456-abc12"),
            "job-90601-123456-abC--x--y": ("0601-123456-ab", "job-90601-123456-abC"),
            "plain-guid": (None, "plain-guid"),
            None: (None, None),
        },
    ),
    "platform": (
        requests.is_platform,
        {
            USER_AGENT: True,
            USER_AGENT.upper(): True,
            "copyferry/10.4": False,
            "": False,
            None: False,
        },
    ),
    "number": (
        requests.whole_number,
        {" 200 ": 200, "+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
        | dict.fromkeys([str(2**63), "1.0", "1e3", "\t1", "-", "", "n/a", "٣", None]),
    ),
    "time": (
        times.event_time,
        {
            "2023-06-07T08:06:57.2392409Z": datetime(2023, 6, 7, 8, 6, 57, 239240),
            " 2023-06-07 08:06:57Z ": datetime(2023, 6, 7, 8, 6, 57),
            "2023-06-07": datetime(2023, 6, 7),
            "2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30),
            "2023-06-07T01:00:00.5+05:30": datetime(2023, 6, 6, 19, 30, 0, 500000),
            "2023-06-07T23:00:00-0200": datetime(2023, 6, 8, 1),
            "2023-06-07T23:00:00-02": datetime(2023, 6, 8, 1),
        }
        | dict.fromkeys(
            ["2023", "2023-6-7", "08:06:57", "2023-02-29", "epoch", "now", "", None]
        )
        | dict.fromkeys(["2023-06-07T24:00:00.0Z", "2023-06-07T08:06"])
        | dict.fromkeys(["2023-06-07T01:00:00+25:00"]),
    ),
    "percent decoding": (
        paths.percent_decoded,
        {"a%20b+c": "a b+c", "%c3%A9": "é", "%2520": "%20"}
        | {unchanged: unchanged for unchanged in ("a%20%", "%+1", None)},
    ),
    "parent": (
        paths.parent,
        {"é/ü/c": "é/ü", "a/": "a", "/a": "", "a": "", "": "", None: None},
    ),
    "prefixes": (
        paths.prefixes,
        {"a/b/c": ("a", "a/b", "a/b/c"), "a//": ("a", "a/", "a//")},
    ),
    "folder hour": (
        log_files.folder_hour,
        {"x/y=2023/m=06/d=07/h=09/m=30/PT1H.json": datetime(2023, 6, 7, 9)}
        | dict.fromkeys(
            ["x/y=2023/m=06/d=31/h=09/f", "x/y=2023/m=06/d=07/h=24/f", "x"]
        ),
    ),
    "json object": (
        json_text.is_json_object,
        dict.fromkeys(["{}", ' {"a": [1, {"b": null}]} '], True)
        | dict.fromkeys(["{} x", "{}{}", "{},{}", "[{}]", '{"a":', "{'a':1}"], False)
        | dict.fromkeys(["null", '""', "", None], False),
    ),
    "log record": (
        lambda text: json_text.parse_object_strict(text, LOG_RECORD_SCHEMA).isNotNull(),
        {
            f'{{"properties":{json}}}': True
            for json in ("null", "{}", '{"etag":{"a":1}}')
        }
        | {
            f'{{"properties":{json}}}': False
            for json in ('""', '"a"', "1", "true", "[]", "[{}]")
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    column_fn, expected = CASES[name]
    assert evaluate_column_function(spark, column_fn, expected) == expected


def test_sql_functions_match_column_functions(spark):
    rng = Random(3)
    tokens = [*"////??##;;.:é", "a", "bc", "://", *uris.TABLE_MARKERS]
    input_uris = [None, *(HOST + path for path in PATHS)] + [
        rng.choice([HOST, f"{HOST}/raw/t", "s3a://", "https://", ""])
        + "".join(rng.choices(tokens, k=rng.randrange(10)))
        for _ in range(5000)
    ]
    logs_df = spark.createDataFrame([(uri,) for uri in input_uris], "uri string")
    register_functions(spark)
    columns = ["file_path", "storage_account", "storage_container", "table_path"]
    sql_df = logs_df.selectExpr(
        "uri", *[f"parse_{name}(uri) AS {name}" for name in columns]
    )
    assert tuples(sql_df) == tuples(requests_with_location(logs_df))
    assert (
        spark.sql("SELECT parse_cluster_id('0601-123456-a1--x')").first()[0]
        == "0601-123456-a1"
    )


def test_feed_path_includes_account_and_feed_name():
    assert log_files.build_feed_path("read", "logs", "s", "g", "lake") == (
        "abfss://insights-logs-storageread@logs.dfs.core.windows.net/resourceId=/subscriptions/s"
        "/resourceGroups/g/providers/Microsoft.Storage/storageAccounts/lake/blobServices/default/"
    )
