"""Readers for input tables stored in a Parquet directory or a catalog schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from laketrail.sources.schemas import INPUT_TABLES

# Streams process a backlog in micro-batches of this size and checkpoint after each one.
BYTES_PER_BATCH = 256 * 2**30

# A file stream ignores files this much older than its newest file (one week by default). Restored
# or copied files keep their original timestamps, so the limit is effectively disabled.
_MAX_FILE_AGE = "36500d"


def file_stream(spark: SparkSession, bytes_per_batch: int) -> DataStreamReader:
    """Return a reader that streams all new files, regardless of age, in size-limited batches."""
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    )


class Inputs(Protocol):
    """Interface for reading the tables in ``schemas.INPUT_TABLES`` by name.

    ``mapping_table`` may name a published ``job_table_map``. If set, reports that only need the
    mapping read that table instead of scanning the logs.
    """

    mapping_table: str | None

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the current contents of the table."""

    def whole_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the table with its stored schema instead of the declared schema."""

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the table as a stream of appended files."""


@dataclass(frozen=True)
class FolderInputs:
    """Input tables at ``<folder>/<name>.parquet``, each a single file or a directory."""

    folder: str
    mapping_table: str | None = None
    bytes_per_batch: int = BYTES_PER_BATCH

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def whole_table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        # File streams accept a directory or glob but not a single file; braces make this a glob.
        return (
            file_stream(spark, self.bytes_per_batch)
            .schema(INPUT_TABLES[name])
            .option("recursiveFileLookup", True)
            .parquet(f"{self.folder}/{{{name}.parquet}}")
        )


@dataclass(frozen=True)
class CatalogInputs:
    """Input tables in a catalog schema. ``names`` holds qualified names for tables outside it."""

    schema: str
    names: Mapping[str, str] = field(default_factory=dict)
    mapping_table: str | None = None
    bytes_per_batch: int = BYTES_PER_BATCH

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self._full_name(name))

    whole_table = table

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        return file_stream(spark, self.bytes_per_batch).table(self._full_name(name))

    def _full_name(self, name: str) -> str:
        return self.names.get(name, f"{self.schema}.{name}")
