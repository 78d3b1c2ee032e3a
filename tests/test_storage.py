"""Tests for scratch tables, load partitions and session settings."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from laketrail.session import service_principal_settings, settings
from laketrail.sources import scratch
from laketrail.sources.stores import (
    AppendOnlyTable,
    RevisedTable,
    partition_by_bucket,
    partition_by_day,
)
from laketrail.sources.warehouse import Warehouse
from tests.comparing import tuples

SCHEMA_DDL = "at date, n int"
MONDAY = date(2023, 6, 5)
TUESDAY = date(2023, 6, 6)


def test_scratch_tables_use_checkpoint_dir_and_scope_removes_only_its_own(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch.scope():
        scratch.materialize(spark.range(4))
        warehouse = Warehouse.temporary(spark)
        warehouse.table("numbers").publish(spark.range(5))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert not spark.catalog.databaseExists(warehouse.schema)
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id long")
    with pytest.raises(PySparkException):
        table.add("a", spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull()))
    assert table.read().count() == 0
    for label in "aab":
        table.add(label, spark.range(2))
    assert tuples(table.read()) == {(0,): 2, (1,): 2}


def test_revision_supersedes_only_affected_date_partitions(spark, tmp_path):
    table = RevisedTable(spark, str(tmp_path), SCHEMA_DDL, partition_by_day("at"))
    table.revise("z", spark.createDataFrame([(MONDAY, 1), (TUESDAY, 1)], SCHEMA_DDL))
    table.revise("a", spark.createDataFrame([(TUESDAY, 2)], SCHEMA_DDL))
    table.revise("z", spark.createDataFrame([(MONDAY, 3)], SCHEMA_DDL))
    assert tuples(table.read()) == {(MONDAY, 1): 1, (TUESDAY, 2): 1}
    assert tuples(spark.read.parquet(*table.superseded_folders())) == {(TUESDAY, 1): 1}


def test_merge_rewrites_only_affected_buckets_and_expires_only_own_versions(
    spark, tmp_path
):
    def open_table():
        return RevisedTable(
            spark, str(tmp_path), "id long", partition_by_bucket(["id"], 4), editions=2
        )

    open_table().revise("first", spark.range(100))
    table = open_table()
    initial_files = set(table.read().inputFiles())
    for label in "abcd":
        table.merge(label, spark.range(100, 101), lambda df: df.distinct())
    assert table.read().count() == 101
    assert len(initial_files - set(table.read().inputFiles())) == 1
    superseded_labels = [
        Path(folder).parent.name.partition("-")[2]
        for folder in table.superseded_folders()
    ]
    assert (superseded_labels, table.labels()) == (["first", "c"], ["first", *"abcd"])


def test_only_scratch_tables_can_be_discarded(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/table")
    with pytest.raises(KeyError):
        scratch.discard(spark.read.parquet(f"{tmp_path}/table"))


def test_republishing_can_change_schema_and_format(spark):
    table = Warehouse.temporary(spark).table("numbers")
    original_df = table.publish(spark.range(2))
    republished_df = replace(table, table_format="orc").publish(
        spark.range(1).selectExpr("'a' AS provider")
    )
    assert (tuples(republished_df), table.recorded_format(spark)) == (
        {("a",): 1},
        "orc",
    )
    assert original_df.count() == 2


def test_settings_are_restored_on_exit(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.laketrail.trial": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.laketrail.trial", None) is None


def test_service_principal_settings_include_tenant_endpoint_and_credentials():
    # These are dummy credentials.
    conf = service_principal_settings("tenant", "client", "not-a-secret")
    prefix = "spark.hadoop.fs.azure.account.oauth2.client"
    assert conf[f"{prefix}.endpoint"].endswith("/tenant/oauth2/token")
    assert (conf[f"{prefix}.id"], conf[f"{prefix}.secret"]) == (
        "client",
        "not-a-secret",
    )
