"""Generate input tables with a high rate of edge cases and malformed values.

All data is synthetic, and much of it is deliberately corrupted. Values are sampled from short
lists so that ties, duplicates and boundary values occur often.
"""

import json
from datetime import datetime, timedelta
from random import Random

from laketrail.functions.log_files import build_feed_path
from tests.building import (
    USER_AGENT,
    HOST,
    make_cluster_id,
    to_json_line,
    log_row,
    run,
    table,
)

N_JOBS, N_CLUSTERS, N_TABLES = 14, 90, 20

_DAYS = [datetime(2023, 6, day) for day in (6, 7, 13, 14)]
_LOAD_TIMES = [datetime(2023, 6, day) for day in (8, 14, 15, 18, 19)]
_FOLDERS = [
    "db/my%20t",
    "db/my t",
    "db/a+b%C3%A9",
    "db/50%",
    "db/t1/inner",
    "db/stray",
    "part-x/t",
]
_FILES = """
    dt=1/part-0.parquet dt%3D1/h%3D2/part-0.parquet a=1/b%3D2/part-0.parquet dt=1/sub/x=2/y=3.csv
    dt%3d1/f.csv data.orc sub/data.txt .part-0.parquet.crc _committed_1 f.csv;v=1 f.csv#a=b
    _delta_log/99999999999999999999.json _delta_log/_last_checkpoint
""".split()
_URIS = [
    None,
    "",
    "no scheme/raw/db/t1/part-0",
    HOST,
    f"{HOST}?a=/b/c/part-",
    f"{HOST}/a=b/x",
    f"{HOST}//raw/db/t1/part-0",
    f"{HOST}:443/raw/db/t1/part-0",
    f"{HOST}/RAW/db/t1/part-0",
    "http://lake.blob.example.windows.net/raw/db/t2/f.json",
    f"{HOST}/raw/dt=1/x",
]
_TIMES = [
    None,
    "",
    "unknown",
    "2023",
    "2023-06-31T08:00:00Z",
    "2022-12-31T23:59:59.999Z",
    "2023-06-07",
    " 2023-06-14 00:00:00 ",
    "2023-06-14T01:30:00+02:00",
    "2023-06-07T00:30:00.0000019Z",
]
_LOG_FILES = ["y=2023/m=06/d=31/h=00/f", "f"]
_OPERATIONS = [None, "GetPathStatus", "FlushFile", "readfile", "ReadFile"]
_NUMBERS = [None, "", "n/a", "-", "1.5", " 403 ", "+404", "-1", "503", "9" * 20]
_AGENTS = [None, "", "copyferry/10.4", "größe", USER_AGENT.upper()]
_IDENTITIES = [
    None,
    "",
    "anonymous",
    "[]",
    "null",
    '{"type":"OAuth"',
    '{"type":"SAS"} and more',
    "{}",
    '{"requester":{"objectId":""},"authorization":[null,{"principals":[null,{}]}]}',
    '{"requester":{"objectId":"p0"},"authorization":"none"}',
    '{"requester":"p0","authorization":[{"action":"read","principals":[{"id":"p0"}]}]}',
]
_LOCATIONS = [
    None,
    "",
    "dbfs:/user/hive/t",
    "dbfs:/mnt/gone/t",
    "dbfs:/mnt/raw",
    "dbfs:/mnt/raw/db/t3",
    "dbfs:/mnt/raw/deep/t4/",
    "dbfs:/mnt/rawer/t5",
    "dbfs:/mnt/s3/t",
    "wasbs://raw@lake.blob.example.windows.net/db/t6",
    "abfss://raw@LAKE.dfs.a.windows.net/db/t7",
    "abfss://raw@dark.dfs.a.windows.net/a/bc",
    "abfss://raw@dark.dfs.a.windows.net/a/bd",
    "abfss://b@dark.dfs.a.windows.net/a/b",
    "abfss://b@dark.dfs.a.windows.net/a/b-c",
    "abfss://b@dark.dfs.a.windows.net/a/b/c",
]
_LINES = [
    "",
    " \t",
    "plain text",
    "[]",
    "12",
    "null",
    "{}",
    '{"uri":"a"}{"uri":"b"}',
    '{"uri":"cut',
    '{"properties":"text"}',
    '{"properties":[]}',
    '{"properties":null,"URI":null}',
    '{"tier":1,"properties":{"Etag":"x","zone":{"deep":1}}}',
]


class _EdgeCaseRandom(Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _EdgeCaseRandom(seed)
    logs = {
        feed: [_random_request(rng, feed) for _ in range(900)]
        for feed in ("read", "write")
    }
    folders = ["db/my t", "db/a+bé", "db/50%", "db/t1/inner", "db/t2//", "db/idle"]
    return {
        **{f"{feed}_logs": rows + rng.sample(rows, 60) for feed, rows in logs.items()},
        "feed_lines": [_random_feed_line(rng, line_id, logs) for line_id in range(400)],
        "job_runs": [
            _random_run(rng, rng.randrange(N_CLUSTERS - 8)) for _ in range(260)
        ],
        "metastore_inventory": [
            *[table(i) for i in range(N_TABLES)],
            *[table(100 + i, folder) for i, folder in enumerate(folders)],
            *[
                table(200 + i, Location=location)
                for i, location in enumerate(_LOCATIONS)
            ],
        ],
        "monitored_accounts": [
            dict(
                account_name=name,
                subscription_id="s",
                resource_group="g",
                log_account="logs",
            )
            for name in ("lake", "lak", "quiet")
        ],
        "mount_points": [
            {"mount_point": mount_point, "source_url": url}
            for mount_point, url in {
                "/mnt/raw": "abfss://raw@lake.dfs.example.windows.net/",
                "/mnt/raw/deep": "wasbs://RAW@lake.blob.example.windows.net/db//",
                "/mnt/s3": "s3a://bucket/",
            }.items()
        ],
        "table_filters": [
            {"name_fragment": text} for text in "t1 t1 t1/ T2 y%2 d_".split()
        ],
    }


def _random_request(rng: _EdgeCaseRandom, feed: str) -> dict:
    cluster_index = rng.randrange(N_CLUSTERS)
    job_id = cluster_index % N_JOBS
    if feed == "read":
        input_table_ids = [0, job_id // 3, job_id // 3 + 1, job_id + 2 * (job_id % 4)]
        operation = "ReadFile"
        table_id = rng.choice(input_table_ids)
    else:
        operation, table_id = "AppendFile", job_id + 4
    file = rng.choice(
        ["part-0.parquet?timeout=90", f"_delta_log/{rng.randrange(9):020}.json"]
    )
    path = (
        f"{rng.mostly(f'db/t{table_id}', _FOLDERS, 0.1 if feed == 'read' else 0.004)}/"
    )
    path += rng.mostly(file, _FILES, 0.3)
    event_time = _random_timestamp(rng)
    partition_time = event_time + timedelta(hours=rng.mostly(0, [1, 30]))
    account = rng.mostly("lake", ["", "LAKE"])
    feed_path = build_feed_path(feed, "logs", "s", "g", account, "example.windows.net")
    cluster_id = make_cluster_id(cluster_index)
    edge_case_ids = [
        None,
        "",
        "f81d4fae",
        f"job-{cluster_id}--1",
        f"{cluster_id}:1",
        cluster_id,
    ]
    properties = {
        "accountName": rng.mostly("lake", [None]),
        "clientRequestId": rng.mostly(
            f"{cluster_id}--{rng.randrange(9)}", edge_case_ids
        ),
        "objectKey": rng.mostly(f"/lake/raw/{path}", [None, "", "/lake", "lake/raw"]),
        "requestBodySize": rng.mostly("10", _NUMBERS),
        "responseBodySize": rng.mostly("2000", _NUMBERS),
        "userAgentHeader": rng.mostly(USER_AGENT, _AGENTS),
    }
    return log_row(
        time=rng.mostly(f"{event_time.isoformat()}.0000000Z", _TIMES),
        operation=rng.mostly(operation, _OPERATIONS),
        category=rng.mostly(f"Storage{feed.title()}", [None]),
        correlationId=rng.mostly(f"request-{rng.randrange(300)}", [None]),
        durationMs=rng.mostly(str(rng.randrange(500)), _NUMBERS),
        identity=rng.mostly(_random_identity(rng, job_id), _IDENTITIES, 0.2),
        properties=rng.mostly(properties, [None], 0.02),
        statusCode=rng.mostly("200", _NUMBERS, 0.3),
        uri=rng.mostly(f"{HOST}/raw/{path}", _URIS, 0.1 if feed == "read" else 0.002),
        source_file=feed_path
        + rng.mostly(
            f"{partition_time:y=%Y/m=%m/d=%d/h=%H}/m=00/PT1H.json", _LOG_FILES
        ),
        processing_time=rng.choice(_LOAD_TIMES),
    )


def _random_timestamp(rng: _EdgeCaseRandom) -> datetime:
    return rng.choice(_DAYS) + timedelta(
        minutes=30 * rng.choice([0, 1, 2, 4, 20, 21, 46, 47])
    )


def _random_identity(rng: _EdgeCaseRandom, job_id: int) -> str:
    principals = [
        {"id": f"p{job_id}", "type": "ServicePrincipal"},
        {"id": "team", "type": "Group"},
    ]
    decision = {"action": "read", "result": rng.mostly("Granted", ["Denied", None])}
    authorization = [decision | {"principals": principals[: rng.randrange(3)]}]
    requester = {"objectId": f"p{job_id}"}
    return json.dumps(
        {"type": "OAuth", "requester": requester, "authorization": authorization}
    )


def _random_run(rng: _EdgeCaseRandom, cluster_index: int) -> dict:
    tasks = [
        {"task_key": key, "cluster_id": make_cluster_id(cluster_index + 2)}
        for key in ("a", "a", None)
    ]
    return run(
        rng.mostly(
            cluster_index % N_JOBS, [None, -1, 500 + cluster_index, 2**62], 0.04
        ),
        cluster_index,
        cluster_instance=rng.mostly(
            {"cluster_id": make_cluster_id(cluster_index)}, [None, {}]
        ),
        state=rng.mostly(
            {"result_state": "SUCCESS"},
            [None, {}, {"result_state": "FAILED"}, {"result_state": "success"}],
            0.25,
        ),
        start_time=rng.mostly(
            _DAYS[0], [None, _random_timestamp(rng), _random_timestamp(rng)], 0.3
        ),
        end_time=rng.mostly(
            _DAYS[-1], [None, _random_timestamp(rng), datetime(2999, 1, 1)], 0.3
        ),
        run_name=rng.choice([None, "load", "Load", "éclair"]),
        creator_user_name=rng.choice([None, "ann", "Ann", "bo"]),
        workspace=rng.choice([None, "east", "east ", "west"]),
        tasks=rng.mostly(None, [[], [None, {"task_key": "b"}], tasks], 0.3),
    )


def _random_feed_line(
    rng: _EdgeCaseRandom, line_id: int, logs: dict[str, list[dict]]
) -> dict:
    feed = rng.choice(["read", "write"])
    row = rng.mostly(_random_request(rng, feed), logs[feed][:5])
    return {
        "line_id": line_id,
        "feed": rng.mostly(feed, ["delete"], 0.02),
        "file_path": f"resourceId=/s/y=2023/m=06/d=22/h={line_id // 40:02}/m=00/PT1H.json",
        "delivered_at": datetime(2023, 6, 22, 7 + line_id // 40 + rng.randrange(2)),
        "line_text": rng.mostly(to_json_line(row), _LINES, 0.2),
    }
