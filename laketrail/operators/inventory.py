"""Resolve and match the storage locations of metastore tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.functions import paths
from laketrail.functions.locations import (
    LOCATION_KEY,
    MOUNT_SCHEME,
    is_storage_url,
    location_parts,
    parse_storage_url,
)
from laketrail.relational.joins import join_fanout, join_lookup, join_pairs
from laketrail.relational.projection import compute_once

TABLE_NAME_COLUMNS = ["database_name", "table_name"]

_CONTAINER_KEY = ["storage_account", "storage_container"]


def inventory_locations(inventory: DataFrame) -> DataFrame:
    """Parse each table's raw location and flag whether it can be matched to logged paths."""
    tables = inventory.select(
        "table_id", *TABLE_NAME_COLUMNS, F.col("Location").alias("location")
    )
    return with_location_key(tables)


def with_location_key(tables: DataFrame) -> DataFrame:
    """Parse ``location`` into key columns and set ``matchable`` if all of them are non-empty."""
    parsed = compute_once(tables, **location_parts(F.col("location")))
    has_complete_key = F.least(*[F.length(name) for name in LOCATION_KEY]) > 0
    return parsed.withColumn("matchable", F.coalesce(has_complete_key, F.lit(False)))


def matchable_tables(inventory: DataFrame, *columns: str) -> DataFrame:
    """Select ``table_id``, ``columns`` and the location key for tables with a complete key."""
    tables = inventory_locations(inventory).filter("matchable")
    return tables.select("table_id", *columns, *LOCATION_KEY)


def join_tables_by_location(
    df: DataFrame, inventory: DataFrame, *columns: str
) -> DataFrame:
    """Join to tables on the exact location key, then drop it. A row matches zero or more tables."""
    tables = matchable_tables(inventory, *columns)
    return join_fanout(df, tables, LOCATION_KEY).drop(*LOCATION_KEY)


def resolved_locations(
    inventory: DataFrame, mounts: DataFrame, *columns: str
) -> DataFrame:
    """Resolve each table's physical storage location, handling mounts and the blob endpoint.

    Uses the longest mount point that matches the location on whole path segments.
    ``location_kind`` is ``direct``, ``mount``, ``unresolved`` or ``none``. ``columns`` are passed
    through from the inventory.
    """
    location = F.col("Location")
    prefixes = F.when(location.startswith(MOUNT_SCHEME), paths.prefixes(location))
    candidates = inventory.select(
        "table_id", *columns, location, F.explode_outer(prefixes).alias("lead")
    )
    mount_sources = mounts.select(
        F.concat(F.lit(MOUNT_SCHEME), "mount_point").alias("lead"),
        paths.strip_trailing_slashes(F.col("source_url")).alias("source"),
    )
    candidate_url = F.concat("source", F.substr(location, F.length("lead") + 1))
    longest_match_url = F.max_by(
        candidate_url, F.when(candidate_url.isNotNull(), F.length("lead"))
    )
    tables = (
        join_lookup(candidates, mount_sources, ["lead"], "left")
        .groupBy("table_id", *columns, location)
        .agg(longest_match_url.alias("mounted_url"))
    )
    url = F.coalesce("mounted_url", location)
    location_kind = (
        F.when(location.isNull() | (location == ""), "none")
        .when(~is_storage_url(url), "unresolved")
        .when(F.col("mounted_url").isNotNull(), "mount")
        .otherwise("direct")
    )
    return tables.select(
        "table_id",
        *columns,
        location_kind.alias("location_kind"),
        *[part.alias(name) for name, part in parse_storage_url(url).items()],
    )


def filter_tables_with_storage(resolved: DataFrame) -> DataFrame:
    """Filter the output of ``resolved_locations`` to tables with a resolved storage location."""
    return resolved.filter(F.col("location_kind").isin("direct", "mount"))


def overlapping_locations(resolved: DataFrame) -> DataFrame:
    """Find table pairs that share the ``same`` folder or where one ``contains`` the other.

    Each table is joined on its own folder and its ancestors, so only overlapping pairs are built.
    """
    tables = filter_tables_with_storage(resolved).select("table_id", *LOCATION_KEY)
    ancestors = _explode_ancestor_folders(
        tables.withColumnRenamed("table_id", "other_table_id")
    )
    is_same_path = F.col("table_path") == F.col("inner_path")
    return (
        join_pairs(ancestors, tables, LOCATION_KEY)
        .filter(~is_same_path | (F.col("table_id") < F.col("other_table_id")))
        .select(
            "table_id",
            "other_table_id",
            F.when(is_same_path, "same").otherwise("contains").alias("relation"),
        )
    )


def tables_with_overlaps(resolved: DataFrame) -> DataFrame:
    """Find tables that overlap another, comparing folders to avoid enumerating table pairs."""
    tables = filter_tables_with_storage(resolved).select("table_id", *LOCATION_KEY)
    folders = tables.groupBy(*LOCATION_KEY).count()
    shared_folders = folders.filter(F.col("count") > 1).select(*LOCATION_KEY)
    nested_folders = (
        join_lookup(
            _explode_ancestor_folders(folders), folders, LOCATION_KEY, "left_semi"
        )
        .filter(F.col("table_path") != F.col("inner_path"))
        .select(
            *_CONTAINER_KEY,
            F.explode(F.array("table_path", "inner_path")).alias("table_path"),
        )
    )
    overlapping_folders = shared_folders.unionByName(nested_folders).distinct()
    return join_lookup(tables, overlapping_folders, LOCATION_KEY, "left_semi").select(
        "table_id"
    )


def _explode_ancestor_folders(df: DataFrame) -> DataFrame:
    """Explode ``table_path`` into itself and its ancestors; keep the original as ``inner_path``."""
    folders = F.array_union(F.array(F.lit("")), paths.prefixes(F.col("inner_path")))
    renamed = df.withColumnRenamed("table_path", "inner_path")
    return renamed.withColumn("table_path", F.explode(folders))


def database_storage_roots(inventory: DataFrame, mounts: DataFrame) -> DataFrame:
    """Return the deepest folder containing all tables of each database and container.

    The common prefix of the lexicographically smallest and largest paths is shared by every path
    in the group, so only the min and max need to be aggregated.
    """
    folder = F.concat("table_path", F.lit("/"))
    root = paths.common_path_prefix(
        paths.parent(F.min(folder)), paths.parent(F.max(folder))
    )
    return (
        filter_tables_with_storage(
            resolved_locations(inventory, mounts, "database_name")
        )
        .groupBy("database_name", *_CONTAINER_KEY)
        .agg(
            root.alias("root_path"),
            F.count("*").alias("n_tables"),
            F.count_if(F.col("location_kind") == "mount").alias("n_mounted"),
        )
    )
