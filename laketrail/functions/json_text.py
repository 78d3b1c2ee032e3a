"""Strict parsing of text that should be exactly one JSON object.

``from_json`` stops after the first value, so it would accept ``{"a": 1} junk`` or two concatenated
records. To detect these, the text is parsed as the first element of an array that ends with a
sentinel object. The sentinel is the second element only if the text was exactly one value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_SENTINEL_FIELD = "_end_of_text"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# A regex can only match nested brackets to a fixed depth. A log's identity field has five levels.
MAX_PRESERVED_DEPTH = 64

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# This character never appears unescaped in valid JSON.
_SPLIT_DELIMITER = "\x01"


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object, regardless of its fields. Never null."""
    return _parse_with_envelope(text, StructType(), _fits)


def parse_object_strict(text: Column, schema: StructType) -> Column:
    """Parse a single JSON object into a struct; null if invalid or any field has the wrong type."""
    return _parse_with_envelope(
        text, schema, lambda parsed: F.when(_fits(parsed), _unwrap_envelope(parsed))
    )


def parse_object_permissive(text: Column, schema: StructType) -> Column:
    """Parse a single JSON object into a struct, nulling mistyped fields; null if not an object."""

    def extract_object(parsed: Column) -> Column:
        return F.when(_fits(parsed) | is_json_object(text), _unwrap_envelope(parsed))

    return _parse_with_envelope(text, schema, extract_object)


def preserve_raw_values(text: Column, nested_field: str) -> Column:
    """Rewrite a JSON object so that parsing preserves its field values verbatim.

    ``from_json`` re-serializes numbers and objects read as strings: ``1.50`` becomes ``1.5``. Each
    such field, including those inside ``nested_field``, is therefore duplicated with its raw text
    as a string, and the parser keeps the last occurrence. The original is still parsed, so invalid
    JSON stays invalid. Rewriting stops at the first value deeper than ``MAX_PRESERVED_DEPTH``.
    """
    container = "(?!)"
    for _ in range(MAX_PRESERVED_DEPTH):
        container = (
            rf'[{{\[](?:[^"{{}}\[\]]++|{_JSON_STRING_PATTERN}|{container})*+[}}\]]'
        )
    nested_key = "".join(
        rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in nested_field
    )
    key = rf"{_JSON_STRING_PATTERN}\s*+:\s*+"
    token_end = r"(?![\w.+-])"
    lossless_value = (
        rf"{_JSON_STRING_PATTERN}|(?:-?[1-9][0-9]*+|0|null|true|false){token_end}"
    )
    skipped = rf'(?:[\s{{}},]++|"{nested_key}"\s*+:\s*+\{{|{key}(?:{lossless_value}))*+'
    pattern = rf"\G{skipped}({key})({container}|[\w.+-]++)"

    def quote_if_raw_value(part: Column, index: Column) -> Column:
        quoted = F.btrim(F.to_json(F.array(part)), F.lit("[]"))
        return F.when(index % 2 == 0, part).otherwise(quoted)

    parts = F.split(
        F.regexp_replace(text, pattern, f"$0,$1{_SPLIT_DELIMITER}$2{_SPLIT_DELIMITER}"),
        _SPLIT_DELIMITER,
    )
    rewritten = F.array_join(F.transform(parts, quote_if_raw_value), "")
    return F.when(text.contains(_SPLIT_DELIMITER), text).otherwise(rewritten)


def _parse_with_envelope(
    text: Column, schema: StructType, extract: Callable[[Column], Column]
) -> Column:
    element_schema = StructType(
        [*schema.fields, StructField(_SENTINEL_FIELD, StringType())]
    )
    envelope_schema = (
        StructType()
        .add("values", ArrayType(element_schema))
        .add("misfit", StringType())
    )
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit(f',{{"{_SENTINEL_FIELD}":""}}]}}')
    )
    # Bind the result to a lambda argument so it is parsed once, however often ``extract`` uses it.
    return F.transform(
        F.array(F.from_json(wrapped, envelope_schema, _JSON_OPTIONS)), extract
    )[0]


def _fits(parsed: Column) -> Column:
    values = parsed["values"]
    return (
        parsed["misfit"].isNull()
        & F.get(values, 0).isNotNull()
        & F.get(values, 1)[_SENTINEL_FIELD].isNotNull()
        & (F.size(values) == 2)
    )


def _unwrap_envelope(parsed: Column) -> Column:
    return F.get(parsed["values"], 0).dropFields(_SENTINEL_FIELD)
