"""Segment tables by usage with k-means clustering."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.learning import UNLIMITED
from laketrail.relational.windows import with_group_totals
from laketrail.sources.scratch import materialize, materialize_and_count

COUNT_COLUMNS = ["n_reads", "n_writes", "n_reader_jobs", "n_writer_jobs"]
POINTS_PER_TASK = 250_000
SEED = 7

# Training stops when no centroid moves further than this distance.
TOLERANCE = 0.01


def segment_tables(profile: DataFrame, n_segments: int = 5) -> DataFrame:
    """Assign each used table in ``table_usage_profile`` a segment and a distance to its mean.

    Features are the four log-transformed usage counts. Segments are numbered by ascending usage.
    """
    used_tables = profile.filter(F.col("n_reads") + F.col("n_writes") > 0).select(
        "table_id", *COUNT_COLUMNS
    )
    tables = materialize(used_tables)
    features = F.array(*[F.log1p(name) for name in COUNT_COLUMNS])
    centroids = sorted(
        _fit_centroids(tables, features, n_segments),
        key=lambda centroid: (sum(centroid), centroid),
    )
    distances = F.array(
        *[_euclidean_distance(features, F.lit(centroid)) for centroid in centroids]
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    mean = F.array(*[F.avg(F.log1p(name)) for name in COUNT_COLUMNS])
    segmented = tables.withColumn("segment", nearest_index.cast("int"))
    return with_group_totals(segmented, ["segment"], mean=mean).select(
        *segmented.columns,
        _euclidean_distance(features, F.col("mean")).alias("distance"),
    )


def _fit_centroids(
    tables: DataFrame, features: Column, n_segments: int
) -> list[list[float]]:
    """Fit k-means on distinct points weighted by count, sorted to be independent of input order."""
    points, n_points = materialize_and_count(tables.groupBy(*COUNT_COLUMNS).count())
    if n_points <= n_segments:
        return [centroid for (centroid,) in points.select(features).collect()] or [
            [0.0] * len(COUNT_COLUMNS)
        ]
    training_df = (
        points.repartition(1 + math.ceil(n_points / POINTS_PER_TASK), *COUNT_COLUMNS)
        .sortWithinPartitions(*COUNT_COLUMNS)
        .select(array_to_vector(features).alias("features"), "count")
    )
    kmeans = KMeans(
        k=n_segments, seed=SEED, weightCol="count", maxIter=UNLIMITED, tol=TOLERANCE
    )
    return [
        centroid.round(9).tolist()
        for centroid in kmeans.fit(training_df).clusterCenters()
    ]


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
