"""Detect per-job run volume anomalies using the modified z-score of Iglewicz and Hoaglin."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.relational.windows import with_group_totals
from laketrail.sources.scratch import materialize

# Converts the median absolute deviation (MAD) to a standard deviation for normal data.
MAD_SCALE_FACTOR = 1.4826


def detect_run_volume_anomalies(
    run_map: DataFrame, min_runs: int = 5, threshold: float = 3.5
) -> DataFrame:
    """Score each run's event count in ``run_table_map`` against the median for its job.

    Medians are robust to outliers such as backfills, which would shift a mean and go undetected.
    They are exact and need one counter per distinct volume, so aggregation state stays small even
    for jobs with many runs.
    """
    runs = materialize(
        run_map.groupBy("job_id", "run_id").agg(F.sum("n_events").alias("n_events"))
    )
    runs_with_median = with_group_totals(
        runs, ["job_id"], n_runs=F.count("*"), median_events=F.median("n_events")
    ).filter(F.col("n_runs") >= min_runs)
    deviation = F.col("n_events") - F.col("median_events")
    scaled_mad = MAD_SCALE_FACTOR * F.greatest("median_deviation", F.lit(1))
    return (
        with_group_totals(
            runs_with_median, ["job_id"], median_deviation=F.median(F.abs(deviation))
        )
        .withColumn("score", deviation / scaled_mad)
        .withColumn("is_anomaly", F.abs("score") > threshold)
        .drop("n_runs")
    )
