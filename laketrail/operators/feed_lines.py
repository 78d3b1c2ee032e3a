"""Parse raw lines from the JSON feeds into log records.

A line is valid if it is exactly one JSON object whose ``properties`` is an object, null or absent.
Unknown fields are dropped, and numbers and objects in string fields are kept as raw JSON.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laketrail.functions.json_text import (
    parse_object_strict,
    is_json_object,
    preserve_raw_values,
)
from laketrail.functions.log_files import FEEDS, extract_time_partitions
from laketrail.relational.projection import compute_once
from laketrail.sources import schemas

# Only the fields needed for an access event. Parsing with a pruned schema is faster.
ACCESS_RECORD_SCHEMA = schemas.record_schema(
    ["time", "operationName", "uri", "properties"],
    ["clientRequestId", "userAgentHeader"],
)


def filter_known_feeds(feed_lines: DataFrame) -> DataFrame:
    """Keep only lines from the read and write feeds."""
    return feed_lines.filter(F.col("feed").isin(*FEEDS))


def parse_valid_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return valid lines with the ``schema`` fields added as columns. Assumes string values."""
    parsed = compute_once(lines, record=parse_object_strict(F.col("line_text"), schema))
    return parsed.filter(F.col("record").isNotNull()).select(*lines.columns, "record.*")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify lines as valid or invalid, dropping blank lines.

    Valid lines get a parsed ``record``. Invalid lines keep their raw text and get a ``reason``.
    """
    text = F.col("line_text")
    is_invalid = F.col("record").isNull()
    record = parse_object_strict(
        preserve_raw_values(text, "properties"), schemas.LOG_RECORD_SCHEMA
    )
    reason = F.when(is_json_object(text), "bad_properties").otherwise("not_json_object")
    return compute_once(lines.filter(text.rlike(r"[^ \t]")), record=record).withColumns(
        {"line_text": F.when(is_invalid, text), "reason": F.when(is_invalid, reason)}
    )


def to_table_rows(classified_lines: DataFrame) -> DataFrame:
    """Project the output of ``classify_lines`` onto the log and quarantine table columns."""
    return (
        classified_lines.select("record.*", *schemas.QUARANTINE_TABLE_SCHEMA.names)
        .withColumns(extract_time_partitions(F.col("source_file")))
        .select(*schemas.LOG_TABLE_SCHEMA.names, "line_text", "reason")
    )


def detect_schema_drift(feed_lines: DataFrame) -> DataFrame:
    """Report fields in valid lines that aren't in the schema, and when each first arrived."""

    def find_unknown_fields(
        parent: str, json: Column, known_fields: list[str]
    ) -> Column:
        names = F.array_except(
            F.coalesce(F.json_object_keys(json), F.array()), F.lit(known_fields)
        )
        return F.transform(
            names,
            lambda name: F.struct(
                F.lit(parent).alias("parent"), name.alias("field_name")
            ),
        )

    text = F.col("line_text")
    unknown_fields = F.concat(
        find_unknown_fields(
            "top", text, [*schemas.RECORD_FIELDS, *schemas.PATH_PARTITION_FIELDS]
        ),
        find_unknown_fields(
            "properties",
            F.get_json_object(text, "$.properties"),
            schemas.PROPERTY_FIELDS,
        ),
    )
    # Few lines have unknown fields, so filter first and validate only those.
    drifted_lines = compute_once(
        filter_known_feeds(feed_lines), fields=unknown_fields
    ).filter(F.size("fields") > 0)
    return (
        parse_valid_records(drifted_lines, ACCESS_RECORD_SCHEMA)
        .select("feed", "delivered_at", F.inline("fields"))
        .groupBy("feed", "parent", "field_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("delivered_at").alias("first_delivered_at"),
        )
    )
