"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results that are reused or feed the next loop iteration are written as Parquet. This truncates
their lineage, protects against executor loss, and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from laketrail.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="laketrail-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared checkpoint directory."""
    scratch_dir = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/laketrail-{uuid.uuid4().hex}"
    )
    file_system, path = folders.hadoop_path(spark, scratch_dir)
    register_cleanup(lambda: file_system.delete(path, True))
    return scratch_dir


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch directories and schemas created within this context.

    DataFrames built in the context may depend on those directories, so write them before exiting.
    """
    with ExitStack() as cleanups:
        cleanups.callback(_cleanups.reset, _cleanups.set(cleanups))
        yield


def register_cleanup(cleanup: Callable[[], object]) -> None:
    """Register ``cleanup`` to run when the innermost ``scope`` exits. No-op outside a scope."""
    if (cleanups := _cleanups.get()) is not None:
        cleanups.callback(cleanup)


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _folders[materialized_df] = path
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read afterwards."""
    for df in dfs:
        file_system, path = folders.hadoop_path(df.sparkSession, _folders.pop(df))
        file_system.delete(path, True)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_cols)), observation.get


def materialize_and_count(
    frame: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows, or only those matching ``where``."""
    count = F.count("*") if where is None else F.count_if(where)
    materialized_df, metrics = materialize_with_metrics(frame, n_rows=count)
    return materialized_df, metrics["n_rows"]
