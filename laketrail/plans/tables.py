"""Access to the input tables used by reports."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from laketrail.operators.logs import union_feeds
from laketrail.operators.mapping import DEPENDENCY_KEY, dependencies, job_table_map
from laketrail.sources.inputs import FolderInputs, Inputs
from laketrail.sources.scratch import materialize

# A path to a directory of Parquet tables, or an ``Inputs`` instance.
Source = str | PathLike | Inputs


class TableReader:
    """Reads input tables from a source using the given Spark session."""

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._inputs = (
            FolderInputs(str(source)) if isinstance(source, str | PathLike) else source
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._inputs.table(self._spark, name)

    @property
    def logs(self) -> DataFrame:
        """The union of the read and write logs, with a ``feed`` column."""
        return union_feeds(self["read_logs"], self["write_logs"])

    @property
    def runs(self) -> DataFrame:
        """The scheduler's job run history."""
        return self["job_runs"]

    @property
    def inventory(self) -> DataFrame:
        """The metastore table inventory."""
        return self["metastore_inventory"]

    @property
    def inventory_dump(self) -> DataFrame:
        """The raw metastore inventory dump, with all of its original columns."""
        return self._inputs.whole_table(self._spark, "metastore_inventory")

    @property
    def lineage(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Logs, runs and inventory, in the argument order expected by the mapping operators."""
        return self.logs, self.runs, self.inventory

    def mapping(self) -> DataFrame:
        """Read the published job-to-table mapping if one is configured, otherwise compute it."""
        if self._inputs.mapping_table:
            return self._spark.table(self._inputs.mapping_table)
        return job_table_map(*self.lineage)

    def dependencies(self) -> DataFrame:
        """Return the mapping's key columns, materialized for reuse unless already published."""
        if self._inputs.mapping_table:
            return self.mapping().select(*DEPENDENCY_KEY)
        return materialize(dependencies(*self.lineage))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return self._inputs.stream(self._spark, name)

    def log_stream(self) -> DataFrame:
        """Return the union of the read and write logs as a streaming DataFrame."""
        return union_feeds(self.stream("read_logs"), self.stream("write_logs"))
