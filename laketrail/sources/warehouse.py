"""Output tables: storage locations and catalog registration."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from laketrail.sources import folders, scratch
from laketrail.sources.stores import RevisedTable


@dataclass(frozen=True)
class CatalogTable:
    """A table stored at ``location`` and registered as ``schema.name``.

    ``table_format`` is any Spark file source that resolves columns by name and supports structs,
    such as ``parquet``, ``orc`` or ``avro``.
    """

    schema: str
    name: str
    location: str
    table_format: str = "parquet"

    @property
    def full_name(self) -> str:
        """The quoted, schema-qualified name for use in SQL and ``spark.table``."""
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(self.name)}"

    def register(
        self,
        spark: SparkSession,
        table_schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Register the table over all files under its location if needed, and return its rows.

        ``partition_by`` lists the Hive-style (``name=value``) partition columns, typed as strings.
        """
        if not spark.catalog.tableExists(self.full_name):
            folders.create_folder(spark, self.location)
            self._create(spark, table_schema, self.location, partition_by)
        spark.catalog.refreshTable(self.full_name)
        return spark.table(self.full_name)

    def add_partitions(self, spark: SparkSession, paths: Sequence[str]) -> None:
        """Add the ``name=value/...`` partitions to the catalog if the table is registered."""

        def build_partition_clause(path: str) -> str:
            pairs = (segment.split("=", 1) for segment in path.split("/"))
            spec = ", ".join(
                f"{_quote_identifier(name)} = {_quote_literal(value)}"
                for name, value in pairs
            )
            return f"PARTITION ({spec})"

        if paths and spark.catalog.tableExists(self.full_name):
            clauses = " ".join(map(build_partition_clause, paths))
            spark.sql(f"ALTER TABLE {self.full_name} ADD IF NOT EXISTS {clauses}")

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the published table.

        The data is written to a new version folder before the catalog entry is updated, so a
        failed job leaves the table unchanged and running queries can finish.
        """
        spark = df.sparkSession
        versioned_table = RevisedTable(
            spark, self.location, df.schema, table_format=self.table_format
        )
        versioned_table.revise(uuid.uuid4().hex, df)
        folder = folders.qualify_path(spark, versioned_table.newest_folder())
        if not spark.catalog.tableExists(self.full_name):
            self._create(spark, df.schema, folder)
        elif self._fits(df):
            spark.sql(
                f"ALTER TABLE {self.full_name} SET LOCATION {_quote_literal(folder)}"
            )
        elif spark.catalog.getTable(self.full_name).tableType == "EXTERNAL":
            # Dropping an external table does not delete its data files.
            spark.sql(f"DROP TABLE {self.full_name}")
            self._create(spark, df.schema, folder)
        else:
            raise ValueError(
                f"{self.full_name} exists with other columns or in another format"
            )
        return spark.table(self.full_name)

    def recorded_format(self, spark: SparkSession) -> str:
        """Return the table's format (provider) from the catalog, in lowercase."""
        metadata = spark.sql(f"DESCRIBE EXTENDED {self.full_name}").collect()
        return {name: value for name, value, _ in metadata}.get("Provider", "").lower()

    def _fits(self, df: DataFrame) -> bool:
        spark = df.sparkSession
        same_format = self.recorded_format(spark) == self.table_format.lower()
        return same_format and spark.table(self.full_name).dtypes == df.dtypes

    def _create(
        self,
        spark: SparkSession,
        table_schema: StructType,
        folder: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.schema)}")
        path = folders.qualify_path(spark, folder)
        if not partition_by:
            spark.catalog.createTable(
                self.full_name,
                path,
                self.table_format,
                table_schema,
                recursiveFileLookup="true",
            )
            return
        partition_fields = [StructField(name, StringType()) for name in partition_by]
        spark.sql(
            f"CREATE TABLE {self.full_name} ({StructType([*table_schema, *partition_fields]).toDDL()})"
            f" USING {_quote_identifier(self.table_format)}"
            f" PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))}) LOCATION {_quote_literal(path)}"
        )
        pattern = "/".join(f"{name}=*" for name in partition_by)
        self.add_partitions(spark, folders.list_children(spark, folder, pattern))


@dataclass(frozen=True)
class Warehouse:
    """A catalog schema with a table format and a root folder for tables and checkpoints."""

    schema: str
    root: str
    table_format: str = "parquet"

    @classmethod
    def temporary(
        cls, spark: SparkSession, table_format: str = "parquet"
    ) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        schema = f"laketrail_{uuid.uuid4().hex}"
        root = scratch.new_scratch_path(spark)
        spark.sql(
            f"CREATE SCHEMA {schema} LOCATION {_quote_literal(folders.qualify_path(spark, root))}"
        )
        scratch.register_cleanup(lambda: spark.sql(f"DROP SCHEMA {schema} CASCADE"))
        return cls(schema, root, table_format)

    def table(self, name: str) -> CatalogTable:
        """Return a reference to the named table in this warehouse."""
        return CatalogTable(self.schema, name, f"{self.root}/{name}", self.table_format)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/_checkpoints/{name}"


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
