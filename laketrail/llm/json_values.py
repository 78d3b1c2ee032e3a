"""Parse, validate and serialize the JSON values in tool calls."""

import json
import math
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from json.encoder import encode_basestring
from typing import Any

# Maps each JSON Schema constraint keyword to the type it applies to and its predicate.
_BOUND_CHECKS = {
    "minimum": ("number", lambda value, bound: value >= bound),
    "maximum": ("number", lambda value, bound: value <= bound),
    "exclusiveMinimum": ("number", lambda value, bound: value > bound),
    "exclusiveMaximum": ("number", lambda value, bound: value < bound),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
}
_STRUCTURAL_KEYWORDS = (
    "additionalProperties anyOf const enum items properties required type".split()
)
_ANNOTATION_KEYWORDS = "$schema default description examples format title".split()
_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}

Schema = Mapping[str, Any] | bool


def canonical(value: Any) -> str:
    """Serialize a value as canonical JSON (RFC 8785), except that integers keep full precision.

    The output has no whitespace, keys are sorted, and equal numbers serialize identically. NaN and
    infinity raise a ``ValueError``.
    """
    if isinstance(value, str):
        return encode_basestring(value)
    if type(value) is int:
        return str(value)
    if isinstance(value, dict):
        keys = sorted(
            value, key=None if all(map(str.isascii, value)) else _utf16_sort_key
        )
        members = [f"{encode_basestring(key)}:{canonical(value[key])}" for key in keys]
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if not isinstance(value, float):
        return json.dumps(value)
    if not math.isfinite(value):
        raise ValueError(f"{value} is no JSON number")
    normalized = Decimal(repr(value + 0.0)).normalize()
    return format(normalized, "f" if -7 < normalized.adjusted() < 21 else "e")


def parse_object(text: str, max_depth: int = 64) -> dict | None:
    """Parse a JSON object; return None if it is invalid, too deep or has no unique canonical form."""

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return members

    try:
        value = json.loads(text, object_pairs_hook=reject_duplicate_keys)
        canonical(value).encode()
    except (ValueError, RecursionError):
        return None
    return (
        value
        if isinstance(value, dict) and _is_within_depth(value, max_depth)
        else None
    )


def check_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema uses keywords that ``iter_violations`` doesn't support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - {
        *_BOUND_CHECKS,
        *_STRUCTURAL_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ]:
        check_schema(subschema)


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Validate a value against a JSON Schema, yielding the path and keyword of each violation."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}: not allowed"]
        return
    types = _json_types(value)
    allowed = schema.get("type", types)
    if types.isdisjoint([allowed] if isinstance(allowed, str) else allowed):
        yield f"{path}: type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}: enum"
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        yield f"{path}: const"
    if "anyOf" in schema and all(
        any(iter_violations(value, option)) for option in schema["anyOf"]
    ):
        yield f"{path}: anyOf"
    for keyword, (json_type, predicate) in _BOUND_CHECKS.items():
        if (
            keyword in schema
            and json_type in types
            and not predicate(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        missing = [key for key in schema.get("required", []) if key not in value]
        yield from (f"{path}.{key}: required" for key in missing)
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for key in sorted(value):
            yield from iter_violations(
                value[key], properties.get(key, additional), f"{path}.{key}"
            )


def _utf16_sort_key(key: str) -> bytes:
    return key.encode("utf-16-be")


def _json_types(value: Any) -> set[str]:
    if type(value) in _TYPE_NAMES:
        return {_TYPE_NAMES[type(value)]}
    return {"number", "integer"} if value == int(value) else {"number"}


def _is_within_depth(value: Any, max_depth: int) -> bool:
    if not isinstance(value, dict | list):
        return True
    members = value.values() if isinstance(value, dict) else value
    return max_depth > 0 and all(
        _is_within_depth(member, max_depth - 1) for member in members
    )
