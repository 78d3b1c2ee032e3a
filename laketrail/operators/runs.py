"""Extract jobs and their clusters from the scheduler's run listing.

The listing contains duplicate runs, so job-cluster pairs are deduplicated here to avoid
multiplying rows in downstream joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"


def is_successful() -> Column:
    """Return whether the run succeeded, or null if it has no result yet."""
    return F.col("state.result_state") == SUCCESS


def run_cluster_id() -> Column:
    """Return the run-level cluster id, which is null for multi-task and skipped runs."""
    return F.col("cluster_instance.cluster_id")


def successful_runs(runs: DataFrame) -> DataFrame:
    """Return successful runs, flattened but not deduplicated."""
    return runs.filter(is_successful()).select(
        "job_id",
        run_cluster_id(),
        "start_time",
        "run_name",
        "run_id",
        "state.result_state",
        "creator_user_name",
        "task",
        "trigger",
        "format",
        "workspace",
    )


def distinct_job_cluster_pairs(runs: DataFrame, *columns: str) -> DataFrame:
    """Return distinct combinations of job, cluster and ``columns``, dropping rows with nulls."""
    return runs.select("job_id", run_cluster_id(), *columns).dropna().distinct()


def job_clusters(runs: DataFrame, *columns: str) -> DataFrame:
    """Return the clusters on which each job had at least one successful run."""
    return distinct_job_cluster_pairs(runs.filter(is_successful()), *columns)


def task_clusters(runs: DataFrame) -> DataFrame:
    """Return the distinct clusters per job and task from successful multi-task runs."""
    return (
        runs.filter(is_successful())
        .select("job_id", F.explode("tasks").alias("one_task"))
        .select("job_id", "one_task.task_key", "one_task.cluster_id")
        .dropna(subset=["job_id", "cluster_id"])
        .distinct()
    )


def listed_clusters(runs: DataFrame) -> DataFrame:
    """Return all distinct run-level and task-level cluster ids, regardless of run state."""
    task_cluster_ids = F.coalesce(F.col("tasks.cluster_id"), F.array())
    cluster_id = F.explode(F.concat(F.array(run_cluster_id()), task_cluster_ids)).alias(
        "cluster_id"
    )
    return runs.select(cluster_id).dropna().distinct()


def run_windows(runs: DataFrame) -> DataFrame:
    """Return each successful run's time windows on its cluster, non-overlapping within the run.

    If a run is listed with differing times, each window is clipped to start after the previous
    ones end, so an event matches at most one of them.
    """
    preceding_rows = (
        Window.partitionBy("run_id", "job_id", "cluster_id")
        .orderBy("start_time", "end_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    min_start_time = F.max("end_time").over(preceding_rows) + F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    return (
        job_clusters(runs, "run_id", "start_time", "end_time")
        .withColumn("start_time", F.greatest("start_time", min_start_time))
        .filter(F.col("start_time") <= F.col("end_time"))
    )


def job_details(runs: DataFrame) -> DataFrame:
    """Return each job's name, owner and workspace from its latest run, as all three can change."""
    source_columns = {
        "job_name": "run_name",
        "owner": "creator_user_name",
        "workspace": "workspace",
    }
    latest_run = F.max(F.struct("start_time", "run_id", *source_columns.values()))
    return (
        runs.filter(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            *[latest_run[source].alias(name) for name, source in source_columns.items()]
        )
    )
