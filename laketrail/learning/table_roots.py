"""Infer the root folders of unregistered tables without a predefined list of markers.

Any ancestor folder of a logged file is a candidate table root. Files in registered tables provide
labels for a naive Bayes model. Its features are the name patterns of the candidate and its child
folder, the candidate's depth, and whether it has sibling tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.functions import paths, requests, uris
from laketrail.functions.locations import LOCATION_KEY
from laketrail.operators.logs import field, requests_with_location
from laketrail.operators.mapping import match_tables_by_longest_prefix
from laketrail.relational.joins import flag_matches, join_lookup
from laketrail.sources.scratch import materialize, materialize_with_metrics

_CONTAINER_KEY = ["storage_account", "storage_container"]
_FOLDER_KEY = [*_CONTAINER_KEY, "folder"]
_ROOT_KEY = [*_CONTAINER_KEY, "root_path"]


def discover_roots(
    logs: DataFrame, table_locations: DataFrame, holdout_modulus: int | None
) -> DataFrame:
    """Predict table roots for logged files outside the locations from ``resolved_locations``.

    ``n_files`` counts the distinct files under each root. For evaluation, locations whose lowest
    table id is divisible by ``holdout_modulus`` are held out of training, and ``is_hidden`` flags
    predictions that match a held-out location.
    """
    is_held_out = (
        F.min("table_id") % holdout_modulus == 0 if holdout_modulus else F.lit(False)
    )
    tables_by_location = table_locations.filter(F.col("table_path") != "").groupBy(
        *LOCATION_KEY
    )
    locations = materialize(tables_by_location.agg(is_held_out.alias("hidden")))
    folders = materialize(_extract_file_folders(logs))
    predicted_roots = _predict_roots(
        folders, locations.filter("NOT hidden").drop("hidden")
    )
    ancestors = folders.withColumn(
        "root_path", F.explode(paths.prefixes(F.col("folder")))
    )
    file_counts = ancestors.groupBy(*_ROOT_KEY).agg(F.sum("n_files").alias("n_files"))
    held_out = locations.filter("hidden").withColumnRenamed("table_path", "root_path")
    return flag_matches(
        file_counts.join(predicted_roots, _ROOT_KEY), held_out, _ROOT_KEY, "is_hidden"
    )


def _predict_roots(folders: DataFrame, known_roots: DataFrame) -> DataFrame:
    """Return the most likely root of each folder outside the known roots, deduplicated."""
    matched_folders = match_tables_by_longest_prefix(
        folders.select(*_FOLDER_KEY), known_roots
    )
    is_root = F.col("is_root")
    candidates, class_counts = materialize_with_metrics(
        _build_root_candidates(
            folders.join(matched_folders, _FOLDER_KEY, "left"), known_roots
        ),
        roots=F.count_if(is_root),
        others=F.count_if(~is_root),
    )
    features = candidates.withColumn("clue", F.explode("clues"))
    # Smooth feature counts towards the prior odds so that rare features have little influence.
    prior_odds = (class_counts["roots"] + 1) / (class_counts["others"] + 1)
    likelihood_ratio = (F.count_if(is_root) / prior_odds + 1) / (
        F.count_if(~is_root) + 1
    )
    model = (
        features.filter(is_root.isNotNull())
        .groupBy("clue")
        .agg(F.log(likelihood_ratio).alias("evidence"))
    )
    scored = (
        join_lookup(features.filter(is_root.isNull()), model, ["clue"], "left")
        .groupBy(*_FOLDER_KEY, "root_path")
        .agg(F.round(F.coalesce(F.sum("evidence"), F.lit(0)), 9).alias("evidence"))
    )
    best_root = F.max(F.struct("evidence", "root_path"))["root_path"].alias("root_path")
    return scored.groupBy(*_FOLDER_KEY).agg(best_root).select(*_ROOT_KEY).distinct()


def _extract_file_folders(logs: DataFrame) -> DataFrame:
    """Return the percent-decoded parent folders of files read or written, with file counts."""
    transfers = logs.filter(field("operation_name").isin(*requests.ACCESS_MODES))
    file_key = paths.percent_decoded(uris.extract_file_key(F.col("file_path")))
    container_cols = [F.lower(name).alias(name) for name in _CONTAINER_KEY]
    files = (
        requests_with_location(transfers, key=file_key)
        .select(*container_cols, "key")
        .dropna()
        .distinct()
    )
    folders = files.groupBy(*_CONTAINER_KEY, paths.parent(F.col("key")).alias("folder"))
    return folders.agg(F.count("*").alias("n_files")).filter(F.col("folder") != "")


def _build_root_candidates(folders: DataFrame, known_roots: DataFrame) -> DataFrame:
    """Build each folder's candidate roots and features. ``is_root`` is null outside known tables."""
    root = F.col("root_path")
    known_root = F.col("table_path")
    parent = paths.parent(root)
    candidates = folders.select(
        "*", F.posexplode(paths.prefixes(F.col("folder"))).alias("depth", "root_path")
    ).withColumn("parent", parent)
    sibling_counts = known_roots.groupBy(
        *_CONTAINER_KEY, paths.parent(known_root).alias("parent")
    ).count()
    # Don't count a training example's own table as a sibling: unregistered tables have no entry.
    own_table_count = parent.eqNullSafe(paths.parent(known_root)).cast("int")
    segments = F.split("folder", "/")
    features = {
        "name": _name_shape(paths.last_segment(root)),
        "below": F.coalesce(
            _name_shape(F.get(segments, F.col("depth") + 1)), F.lit("files")
        ),
        "depth": F.concat_ws("/", segments[0], "depth"),
        "siblings": F.coalesce("count", F.lit(0)) > own_table_count,
    }
    feature_tokens = [
        F.concat_ws(":", F.lit(name), feature) for name, feature in features.items()
    ]
    with_siblings = join_lookup(
        candidates.filter(root != ""),
        sibling_counts,
        [*_CONTAINER_KEY, "parent"],
        "left",
    )
    is_root = (root == known_root).alias("is_root")
    return with_siblings.select(
        *_FOLDER_KEY, root, is_root, F.array(*feature_tokens).alias("clues")
    )


def _name_shape(name: Column) -> Column:
    """Map a folder name to a pattern: ``sales_v2`` to ``a``, ``_tmp`` to ``_a``, ``2023-06`` to ``9``."""
    masked_name = F.regexp_replace(name, r"\p{L}[^=]*", "a")
    return F.regexp_replace(masked_name, r"[0-9][0-9_.:-]*", "9")
