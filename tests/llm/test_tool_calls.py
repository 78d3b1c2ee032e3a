"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

import json
import random

import pyarrow as pa
import pytest

from laketrail.llm import queries
from laketrail.llm.json_values import (
    canonical,
    check_schema,
    parse_object,
    iter_violations,
)
from laketrail.llm.tool_calls import (
    format_conversations,
    link_tool_calls,
    render_conversations,
)
from tests.comparing import records
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {
            "n": {"type": "integer", "minimum": 0},
            "unit": {"enum": ["m", 1]},
            "tags": {"type": "array", "items": {"pattern": "^a"}, "maxItems": 2},
            "note": {"anyOf": [{"type": "null"}, {"type": "string", "minLength": 2}]},
        },
        "required": ["n"],
        "additionalProperties": False,
    }
}


def make_tool_call(call_id, *dependencies, **overrides) -> str:
    body = {
        "name": "add",
        "id": call_id,
        "arguments": {"n": 1},
        "depends_on": dependencies,
    } | overrides
    return f"<tool_call>{json.dumps(body, indent=1)}</tool_call>"


def result(call_id, content="done") -> str:
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def collect_sorted_parts(parts_df) -> list[dict]:
    return sorted(records(parts_df), key=lambda row: (row["conv_id"] or 0, row["part"]))


@pytest.fixture
def rendered(stored):
    """Return a function that renders turns and asserts the join and aggregation paths agree."""

    def render(turns, gather_bytes=2**24, **options) -> list[dict]:
        turns_df = stored(
            [dict(zip(TURNS_SCHEMA.names, turn)) for turn in turns], TURNS_SCHEMA
        )
        joined_df = render_conversations(
            link_tool_calls(turns_df, TOOL_SCHEMAS), **options
        )
        aggregated_df = format_conversations(
            turns_df, TOOL_SCHEMAS, gather_bytes=gather_bytes, **options
        )
        rows = collect_sorted_parts(joined_df)
        assert (aggregated_df.dtypes, collect_sorted_parts(aggregated_df)) == (
            joined_df.dtypes,
            rows,
        )
        return rows

    return render


def test_results_follow_their_calls_in_canonical_json(rendered):
    dependent_call = make_tool_call("b", "a", arguments='{"unit": "m", "n": 2.0}')
    turns = [
        (1, 0, "user", 'Say "é"\n'),
        (1, 1, "assistant", "Wait. " + dependent_call + make_tool_call("a")),
        (1, 2, "user", "Well?"),
        (1, 3, "tool", result("b", {"z": 1e21, "y": [0.50]}) + "\n" + result("a")),
    ]
    (row,) = rendered(turns)
    assert row.pop("json") == (
        '[{"content":"Say \\"é\\"\\n","role":"user","type":"message"},'
        '{"content":"Wait.","role":"assistant","type":"message"},'
        '{"arguments":{"n":1},"depends_on":[],"id":"a","name":"add","type":"tool_call"},'
        '{"content":"done","id":"a","type":"tool_result"},'
        '{"arguments":{"n":2,"unit":"m"},"depends_on":["a"],"id":"b","name":"add",'
        '"type":"tool_call"},'
        '{"content":{"y":[0.5],"z":1e+21},"id":"b","type":"tool_result"},'
        '{"content":"Well?","role":"user","type":"message"}]'
    )
    assert list(row.values()) == [1, 0, 3, 2, 2, [], True]


def test_reports_validation_errors_without_dropping_data(rendered, without_broadcasts):
    cases = [
        ([make_tool_call("a"), result("a"), make_tool_call("b", "a"), result("b")], []),
        (["", result("a"), make_tool_call("a")], []),
        ([make_tool_call("a")], ["missing_result"]),
        (["", result("a")], ["orphan_result"]),
        ([make_tool_call("a"), result("a") + result("a", 2)], ["duplicate_result"]),
        ([make_tool_call("a"), result("a"), make_tool_call("a")], ["duplicate_call"]),
        ([make_tool_call("a", name="sub"), result("a")], ["unknown_tool"]),
        (
            [make_tool_call("a", arguments={}), result("a")],
            ["invalid_arguments $.n: required"],
        ),
        (
            [
                make_tool_call("a", "b") + make_tool_call("b", "a"),
                result("a") + result("b"),
            ],
            ["dependency_cycle"],
        ),
        ([make_tool_call("a", "z"), result("a")], ["unknown_dependency"]),
        (
            [make_tool_call("a", "b"), result("a"), make_tool_call("b"), result("b")],
            ["unknown_dependency"],
        ),
        ([make_tool_call("a")[:-20]], ["malformed_tag"]),
        ([make_tool_call(7)], ["malformed_tag"]),
        (["", result(None)], ["malformed_tag"]),
    ]
    turns = [
        (conv_id, turn, ("assistant", "tool")[turn % 2], text)
        for conv_id, (texts, _) in enumerate(cases)
        for turn, text in enumerate(texts)
    ]
    for (texts, errors), row in zip(cases, rendered(turns), strict=True):
        assert (row["errors"], row["valid"]) == (errors, not errors)
        if errors == ["malformed_tag"]:
            assert [item["content"] for item in json.loads(row["json"])] == texts
        else:
            assert row["n_calls"] + row["n_results"] == "".join(texts).count("<tool_")


def test_long_conversation_is_topologically_sorted_across_parts(rendered):
    rng = random.Random(1)
    turns = [(2, 0, "user", "Short.")]
    dependencies = {}
    for turn in range(0, 60, 2):
        ids = [f"c{turn}_{i}" for i in range(8)]
        for call_id in ids:
            dependencies[call_id] = rng.sample(
                list(dependencies)[-12:], min(len(dependencies), 2)
            )
        calls = "".join(
            make_tool_call(cid, *dependencies[cid]) for cid in rng.sample(ids, 8)
        )
        turns += [(1, turn, "assistant", calls)]
        turns += [(1, rng.randrange(1, 60, 2), "tool", result(cid)) for cid in ids]
    *parts, short_conversation = rendered(turns, part_bytes=4000)
    assert len(parts) > 5 and all(
        part["valid"] and len(part["json"]) < 4400 for part in parts
    )
    assert (short_conversation["conv_id"], short_conversation["part"]) == (2, 0)
    order = [
        (item["type"], item["id"])
        for part in parts
        for item in json.loads(part["json"])
    ]
    assert len(order) == len(set(order)) == 2 * len(dependencies)
    for call_id, dep_ids in dependencies.items():
        call_index = order.index(("tool_call", call_id))
        assert call_index < order.index(("tool_result", call_id))
        assert all(
            order.index(("tool_result", dep_id)) < call_index for dep_id in dep_ids
        )


def test_handles_edge_case_turns(rendered):
    texts = [*EDGE_CASE_TEXTS, make_tool_call("a"), "é" * 2_000_000]
    turns = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    turns += [
        (None, None, None, "last"),
        (None, 4, "user", "twice"),
        (None, 4, "user", "twice"),
    ]
    turns += [(2, 0, "user", "tie"), (2, 0, "assistant", "<tool_call>" * 50_000)]
    null_id_row, first, second = rendered(turns)
    assert [item["content"] for item in json.loads(first["json"])] == [
        t or "" for t in texts
    ]
    assert [
        (item["role"], item["content"]) for item in json.loads(null_id_row["json"])
    ] == [
        *[("user", "twice")] * 2,
        ("unknown", "last"),
    ]
    assert (second["n_messages"], second["errors"]) == (2, ["malformed_tag"])
    assert rendered([]) == []


def test_join_and_aggregation_paths_match_on_random_conversations(rendered):
    rng, turns = random.Random(2), []
    for conv_id in [*[None, 1] * 150, *list(range(2, 150)) * 5]:
        ids = rng.choices("abcdé", k=rng.randrange(4))
        calls = [
            make_tool_call(call_id, *rng.sample("abcdé", rng.randrange(3)))
            for call_id in ids
        ]
        results = [result(call_id, rng.random()) for call_id in ids]
        role, tags = rng.choice(
            [("assistant", calls), ("tool", results), (None, calls)]
        )
        turn = conv_id, rng.choice([None, *range(6)]), role, rng.choice(" x").join(tags)
        turns += [turn] * rng.choice([1, 1, 1, 2])
    rows = rendered(turns, gather_bytes=20_000, part_bytes=500)
    assert len({error for row in rows for error in row["errors"]}) == 6
    n_tags = sum(text.count("<tool_") for _, _, role, text in turns if role)
    assert sum(row["n_calls"] + row["n_results"] for row in rows) == n_tags


def test_uses_distributed_join_only_for_long_conversations(stored):
    turns_df = stored(
        [{"conv_id": 1, "turn": turn} for turn in range(100)], TURNS_SCHEMA
    )

    def get_plan(**options) -> str:
        parts_df = format_conversations(turns_df, TOOL_SCHEMAS, **options)
        return parts_df._jdf.queryExecution().executedPlan().toString()

    assert [
        get_plan().count(node) for node in ("Exchange", "ArrowEvalPython", "Join")
    ] == [1, 1, 0]
    assert "HashJoin" in get_plan(gather_bytes=10_000)


def test_conversations_without_tool_calls_are_unchanged(spark, sample):
    turns_df = queries.table(spark, str(sample), "conversations")
    actual = {
        (row["conv_id"], i): (item["role"], item["content"])
        for row in records(render_conversations(link_tool_calls(turns_df, {})))
        for i, item in enumerate(json.loads(row["json"]))
    }
    rows = sorted(
        read_rows(sample, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    assert [actual[key] for key in sorted(actual)] == [
        (row["role"], row["text"]) for row in rows
    ]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({"n": 1.0, "unit": 1.0, "tags": ["ab", 3], "note": None}, []),
        ({"n": True, "unit": True}, ["$.n: type", "$.unit: enum"]),
        ({"n": -0.5}, ["$.n: type", "$.n: minimum"]),
        ({"n": 0, "tags": ["a", "b", "a"]}, ["$.tags: maxItems", "$.tags[1]: pattern"]),
        (
            {"note": "x", "other": 1},
            ["$.n: required", "$.note: anyOf", "$.other: not allowed"],
        ),
    ],
)
def test_reports_schema_violations(arguments, expected):
    assert list(iter_violations(arguments, TOOL_SCHEMAS["add"])) == expected


def test_rejects_schema_with_unsupported_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"items": {"oneOf": []}}}})


def test_canonicalizes_numbers_key_order_and_escapes():
    numbers = [-0.0, 1e20, 1e21, 1e-6, 1.5e-7, 333333333.33333329, 10**25]
    assert (
        canonical(numbers)
        == f"[0,1{'0' * 20},1e+21,0.000001,1.5e-7,333333333.3333333,{10**25}]"
    )
    assert canonical({"דּ": "\x0f", "😀": "/"}) == '{"😀":"/","דּ":"\\u000f"}'


def test_parse_object_rejects_json_without_unique_canonical_form():
    values = [
        "NaN",
        "1e999",
        '"\\ud800"',
        '1,"a":2',
        "[" * 99 + "]" * 99,
        "[" * 10**5,
        "1} {",
    ]
    assert [parse_object(f'{{"a":{value}}}') for value in values] == [None] * len(
        values
    )
