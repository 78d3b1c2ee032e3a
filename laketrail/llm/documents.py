"""Document keys and helpers shared by the operators.

A document is identified by its ``doc_id`` and ``text``; either may be null. Rows with the same id
but different texts are distinct documents. Rows that match on both are the same document, and each
receives that document's result. Other columns are never read, regardless of their names: reports
omit them, and filters pass them through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.llm.sieve import bloom_join


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def identity(row_id: Column, text: Column) -> Column:
    """Build a non-null document join key that sorts by ``id``, with null ids last."""
    return F.struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        F.xxhash64(text).alias("digest"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``identity`` key as ``doc``, along with its ``text``.

    If the key were in the same projection as a generator, it would be rehashed per generated row.
    """
    return docs.select(identity(F.col("doc_id"), F.col("text")).alias("doc"), "text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each row's ``identity`` key as ``doc`` and all its columns as the struct ``row``."""
    key = identity(F.col("doc_id"), F.col("text"))
    return docs.select(key.alias("doc"), F.struct("*").alias("row"))


def drop_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows whose ``identity`` is in the ``doc`` column of the materialized table ``keys``."""
    return bloom_join(
        select_keyed_rows(docs), keys.select("doc"), "doc", "left_anti"
    ).select("row.*")
