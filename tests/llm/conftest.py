"""Fixtures that build small Parquet-backed tables for the corpus operators."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS_SCHEMA, document_rows, write_table

# Names of columns that the operators create, used to test for name collisions.
CONFLICTING_COLUMN_NAMES = """
    doc row m kept band n_words fingerprint component_id stays count removed suspects spans score
    words labels encoded predicted toxic offset seeds item page payload refers_to conv position json
""".split()


@pytest.fixture
def stored(spark, tmp_path):
    """Return a factory for Parquet-backed DataFrames with extra, conflicting column names."""

    def create_df(rows, schema):
        df = spark.read.parquet(write_table(tmp_path / uuid.uuid4().hex, rows, schema))
        extra_cols = [
            name
            for name in [*CONFLICTING_COLUMN_NAMES, "odd name."]
            if name not in schema.names
        ]
        return df.withColumns(dict.fromkeys(extra_cols, F.lit("extra")))

    return create_df


@pytest.fixture
def documents(stored):
    """Return a factory that builds a documents DataFrame from texts or (doc_id, text) pairs."""
    return lambda texts: stored(document_rows(texts), DOCUMENTS_SCHEMA)
