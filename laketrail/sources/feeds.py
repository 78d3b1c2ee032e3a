"""Readers for the JSON log feeds delivered by the storage service.

Files are read as text lines so that malformed records can be quarantined.
The directory layout uses ``m=`` for both month and minute, which partition discovery rejects, so
recursive file lookup is used instead.
"""

import hashlib
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketrail.functions.log_files import FEEDS, PUBLIC_ENDPOINT_SUFFIX, feed_url
from laketrail.functions.paths import percent_decoded
from laketrail.session import settings
from laketrail.sources import folders
from laketrail.sources.inputs import BYTES_PER_BATCH, file_stream
from laketrail.sources.scratch import materialize_with_metrics
from laketrail.sources.warehouse import CatalogTable, Warehouse

# Metadata used to detect new or modified files.
FILE_STATE_SCHEMA = "source_file string, length bigint, modified bigint"


@dataclass(frozen=True)
class Feed:
    """A ``read`` or ``write`` log directory with its target table, quarantine table and checkpoint.

    Feeds from different monitored accounts may share tables, but not checkpoints. Both tables
    must use the same format and file system.
    """

    name: str
    folder: str
    table: CatalogTable
    quarantine: CatalogTable
    checkpoint: str
    bytes_per_batch: int = BYTES_PER_BATCH

    @classmethod
    def into(cls, warehouse: Warehouse, name: str, folder: str) -> "Feed":
        """Create a feed that writes to the warehouse's ``<name>_logs`` and ``<name>_rejects``."""
        folder = folder.rstrip("/")
        digest = hashlib.sha256(folder.encode()).hexdigest()[:16]
        tables = warehouse.table(f"{name}_logs"), warehouse.table(f"{name}_rejects")
        return cls(name, folder, *tables, warehouse.checkpoint(f"{name}-{digest}"))

    def stream_lines(self, spark: SparkSession) -> DataFrame:
        """Stream new files as rows of ``line_text``, ``source_file`` and ``processing_time``."""
        reader = file_stream(spark, self.bytes_per_batch)
        return _with_provenance(reader.text(self.folder, recursiveFileLookup=True))

    def changed_files(self, processed_df: DataFrame) -> Iterator[DataFrame]:
        """Return batches of non-empty files that are new or modified relative to ``processed_df``.

        Batches follow ``FILE_STATE_SCHEMA``. The directory is listed, but no file is opened.
        """
        listing_df = processed_df.sparkSession.read.load(
            self.folder, "binaryFile", recursiveFileLookup=True
        )
        states_df = listing_df.select(
            F.col("path").alias("source_file"),
            "length",
            F.unix_millis("modificationTime").alias("modified"),
        )
        changed_df = states_df.filter("length > 0").join(
            processed_df, states_df.columns, "left_anti"
        )
        byte_offset = F.sum("length").over(Window.orderBy("source_file")) - F.col(
            "length"
        )
        batched_df, metrics = materialize_with_metrics(
            changed_df.withColumn("batch", F.floor(byte_offset / self.bytes_per_batch)),
            batches=F.sort_array(F.collect_set("batch")),
        )
        return (
            batched_df.filter(F.col("batch") == n).drop("batch")
            for n in metrics["batches"]
        )

    def read_lines(self, files_df: DataFrame) -> DataFrame:
        """Read a batch of files, returning the ``stream_lines`` columns plus ``block_start``.

        As with any file source, the batch's paths must be collected on the driver.
        """
        spark = files_df.sparkSession
        path_rows = files_df.select("source_file").collect()
        escaped_paths = [
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for (path,) in path_rows
        ]
        with limit_listing_parallelism(spark):
            lines_df = spark.read.text(escaped_paths, recursiveFileLookup=True)
        return _with_provenance(
            lines_df, F.col("_metadata.file_block_start").alias("block_start")
        )

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter to this feed's rows and add ``feed`` and the feed-relative ``file_path``."""
        prefix = folders.qualify_path(df.sparkSession, self.folder) + "/"
        relative_path = F.substr("source_file", F.lit(len(prefix) + 1))
        feed_df = df.filter(F.col("source_file").startswith(prefix))
        return feed_df.withColumns(
            {"feed": F.lit(self.name), "file_path": relative_path}
        )


def account_feeds(
    accounts_df: DataFrame,
    warehouse: Warehouse,
    endpoint_suffix: str = PUBLIC_ENDPOINT_SUFFIX,
) -> list[Feed]:
    """Build read and write feeds for ``monitored_accounts``, which is small enough to collect."""
    feed_rows = (
        feed_addresses(accounts_df, endpoint_suffix)
        .orderBy("account_name", "feed")
        .collect()
    )
    return [Feed.into(warehouse, row.feed, row.feed_url) for row in feed_rows]


def feed_addresses(accounts_df: DataFrame, endpoint_suffix: str) -> DataFrame:
    """Return ``account_name``, ``feed`` and ``feed_url`` for both feeds of each account."""
    feeds_df = accounts_df.withColumn("feed", F.explode(F.lit(list(FEEDS))))
    return feeds_df.select(
        "account_name", "feed", feed_url(endpoint_suffix).alias("feed_url")
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one task per file."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def _with_provenance(lines_df: DataFrame, *extra_cols: Column) -> DataFrame:
    return lines_df.select(
        F.col("value").alias("line_text"),
        percent_decoded(F.col("_metadata.file_path")).alias("source_file"),
        _current_utc_timestamp().alias("processing_time"),
        *extra_cols,
    )


def _current_utc_timestamp() -> Column:
    return F.convert_timezone(
        None, F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz")
    )
