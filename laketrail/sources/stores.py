"""Append-only and versioned storage layouts for incrementally loaded tables.

Each load is one directory, written with ``folders.write_if_absent`` and identified by a label.
Writes are idempotent per label, so jobs can be restarted safely. Files are immutable, so writes
do not affect concurrent readers. Each table supports only one writer at a time.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laketrail.sources import folders
from laketrail.sources.scratch import materialize_with_metrics

# An epoch day or bucket number. None identifies the partition for rows with a null date.
PartitionId = int | None

_PARTITION_COLUMN = "part"
_NULL_PARTITION = "none"


def partition_by_day(column: str) -> str:
    """Return a SQL expression that partitions by epoch day, which handles even extreme dates."""
    return f"unix_date(cast({column} AS date))"


def partition_by_bucket(keys: Sequence[str], n_buckets: int = 32) -> str:
    """Return a SQL expression that hash-partitions rows by ``keys``."""
    return f"pmod(xxhash64({', '.join(keys)}), {n_buckets})"


@dataclass(frozen=True)
class _LoadFolders:
    """Loads in ``<location>/<load>/``, split into ``part=<number>/`` by optional SQL ``part``."""

    spark: SparkSession
    location: str
    schema: StructType | str
    part: str | None = None
    table_format: str = "parquet"

    def parts_of(self, df: DataFrame) -> tuple[DataFrame, list[PartitionId]]:
        """Materialize the DataFrame and return it with the IDs of its target partitions."""
        df, metrics = materialize_with_metrics(
            df, parts=F.collect_set(self._part_name())
        )
        return df, [_parse_partition_id(name) for name in metrics["parts"]]

    def _part_name(self):
        return F.coalesce(F.expr(self.part).cast("string"), F.lit(_NULL_PARTITION))

    def _write(self, name: str, df: DataFrame) -> None:
        partition_by = [_PARTITION_COLUMN] if self.part else []
        if self.part:
            df = df.withColumn(_PARTITION_COLUMN, self._part_name()).hint(
                "rebalance", _PARTITION_COLUMN
            )
        folders.write_if_absent(
            df, f"{self.location}/{name}", partition_by, self.table_format
        )

    def _folders(
        self, partitions: Iterable[PartitionId] | None, load: str = "*"
    ) -> list[tuple[str, str]]:
        """Return (load, partition directory) pairs sorted by load name."""
        if self.part is None:
            return [
                (name, "")
                for name in folders.list_children(self.spark, self.location, load)
            ]
        paths = folders.list_children(
            self.spark, self.location, f"{load}/{_PARTITION_COLUMN}=*"
        )
        pairs = [tuple(path.split("/")) for path in paths]
        if partitions is None:
            return pairs
        requested = set(partitions)
        return [
            (name, folder)
            for name, folder in pairs
            if _parse_partition_id(folder) in requested
        ]

    def _read(self, pairs: Iterable[tuple[str, str]]) -> DataFrame:
        paths = [f"{self.location}/{load}/{folder}" for load, folder in pairs]
        if not paths:
            # limit(0) marks the relation as empty, so the optimizer can eliminate joins with it.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.load(paths, self.table_format, self.schema)


class AppendOnlyTable(_LoadFolders):
    """A table containing the union of all its loads."""

    def labels(self) -> list[str]:
        """Return the sorted labels of all existing loads."""
        return folders.list_children(self.spark, self.location)

    def add(self, label: str, df: DataFrame) -> None:
        """Append the rows, unless a load with this label already exists."""
        self._write(label, df)

    def read(self, partitions: Iterable[PartitionId] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later loads do not affect the result."""
        return self._read(self._folders(partitions))

    def parts(self, label: str) -> list[PartitionId]:
        """Return the IDs of the partitions written by a load."""
        return [_parse_partition_id(folder) for _, folder in self._folders(None, label)]

    def read_loads(
        self, labels: Iterable[str], partitions: Iterable[PartitionId] | None = None
    ) -> DataFrame:
        """Read the given loads, optionally restricted to ``partitions``."""
        requested = set(labels)
        return self._read(
            pair for pair in self._folders(partitions) if pair[0] in requested
        )


@dataclass(frozen=True)
class RevisedTable(_LoadFolders):
    """A table where each load supersedes the partitions it writes, or all rows if unpartitioned.

    If ``editions`` is set, a writer retains only that many of its own versions per partition, so a
    stream can run indefinitely. It never deletes earlier writers' data; see ``superseded_folders``.
    """

    editions: int | None = None
    _written: dict[str, deque[str]] = field(
        default_factory=lambda: defaultdict(deque),
        init=False,
        repr=False,
        compare=False,
    )

    def labels(self) -> list[str]:
        """Return the labels of all existing loads, oldest first."""
        return [
            name.partition("-")[2]
            for name in folders.list_children(self.spark, self.location)
        ]

    def revise(self, label: str, df: DataFrame) -> None:
        """Write the rows as a new version, unless a load with this label already exists."""
        if label not in self.labels():
            name = f"{self._last_number() + 1:010d}-{label}"
            self._write(name, df)
            if self.part and self.editions:
                self._retire_editions_before(name)

    def merge(
        self, label: str, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge new and existing rows using ``combine``, rewriting only the affected partitions."""
        if label not in self.labels():
            new_df, existing_df = self.beside_stored(df)
            self.revise(label, combine(existing_df.unionByName(new_df)))

    def beside_stored(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the new rows, computed only once, and the existing rows they would supersede."""
        if self.part is None or not self.labels():
            return df, self.read()
        df, partitions = self.parts_of(df)
        return df, self.read(partitions)

    def read(self, partitions: Iterable[PartitionId] | None = None) -> DataFrame:
        """Read the latest version of all or selected partitions."""
        latest_loads = {folder: load for load, folder in self._folders(partitions)}
        return self._read((load, folder) for folder, load in latest_loads.items())

    def superseded_folders(self) -> list[str]:
        """Return the directories that ``read`` no longer uses, for a retention job to empty.

        A load's directory must be kept, even if empty, so that its label is still recognized.
        """
        pairs = self._folders(None)
        latest_loads = {folder: load for load, folder in pairs}
        return [
            f"{self.location}/{load}/{folder}"
            for load, folder in pairs
            if latest_loads[folder] != load
        ]

    def newest_folder(self) -> str:
        """Return the path of the latest load."""
        return f"{self.location}/{folders.list_children(self.spark, self.location)[-1]}"

    def _last_number(self) -> int:
        names = folders.list_children(self.spark, self.location)
        return int(names[-1].partition("-")[0]) if names else 0

    def _retire_editions_before(self, load: str) -> None:
        for _, folder in self._folders(None, load):
            version_paths = self._written[folder]
            version_paths.append(f"{self.location}/{load}/{folder}")
            if len(version_paths) > self.editions:
                file_system, path = folders.hadoop_path(
                    self.spark, version_paths.popleft()
                )
                file_system.delete(path, True)


def _parse_partition_id(name: str) -> PartitionId:
    value = name.rpartition("=")[2]
    return None if value == _NULL_PARTITION else int(value)
