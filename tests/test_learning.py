"""Tests evaluating the models on held-out data or against brute-force implementations."""

import math
from collections import Counter, defaultdict
from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from laketrail.learning import cluster_kinds, job_guess, segments
from laketrail.plans import models
from laketrail.plans.tables import TableReader
from tests.building import make_cluster_id, log_row, run, table, write_tables
from tests.comparing import multiset, records, run_named_sql, tuples


@pytest.fixture(scope="module")
def large_sample(sample):
    return sample.with_name("sf0.1")


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_predicts_jobs_for_held_out_clusters(spark, large_sample):
    predictions = records(models.orphan_cluster_job_guess(spark, large_sample))
    held_out = [row for row in predictions if row["cluster_role"] == "held_out"]
    assert len(held_out) >= 20
    assert (
        np.mean([row["guessed_job_id"] == row["actual_job_id"] for row in held_out])
        >= 0.9
    )
    assert all(0 <= row["confidence"] <= 1 for row in predictions)


def _compute_cluster_features(folder):
    features = defaultdict(set)
    event_times = defaultdict(list)
    for event in run_named_sql("table_access_events", folder):
        features[event["cluster_id"]].add((event["access_mode"], event["table_id"]))
        event_times[event["cluster_id"]] += filter(None, [event["event_time"]])
    for cluster_id, times in event_times.items():
        features[cluster_id] |= {("HOUR", min(times).hour)} if times else set()
    return features


@pytest.mark.parametrize("tier_ratio", [2, job_guess.TIER_RATIO])
def test_predicted_job_has_highest_cosine_similarity(
    spark, folder, monkeypatch, tier_ratio
):
    monkeypatch.setattr(job_guess, "TIER_RATIO", tier_ratio)
    predictions = records(models.orphan_cluster_job_guess(spark, folder))
    features = _compute_cluster_features(folder)
    jobs_by_cluster = defaultdict(set)
    for row in run_named_sql("flat_runs", folder):
        jobs_by_cluster[row["cluster_id"]] |= {row["job_id"]} - {None}
    profiles = defaultdict(Counter)
    for cluster_id in features.keys() - {row["cluster_id"] for row in predictions}:
        if len(jobs_by_cluster[cluster_id]) == 1:
            profiles[min(jobs_by_cluster[cluster_id])].update(features[cluster_id])
    n_jobs_by_feature = Counter(
        feature for profile in profiles.values() for feature in profile
    )

    def to_unit_vector(counts):
        weights = {
            feature: count
            * math.log1p(len(profiles) / max(n_jobs_by_feature[feature], 1))
            * (job_guess.HOUR_WEIGHT if feature[0] == "HOUR" else 1)
            for feature, count in counts.items()
        }
        return {
            feature: weight / math.hypot(*weights.values())
            for feature, weight in weights.items()
        }

    job_vectors = {job: to_unit_vector(profile) for job, profile in profiles.items()}
    for row in predictions:
        query_vector = to_unit_vector(Counter(features[row["cluster_id"]]))
        similarities = {None: 0} | {
            job: sum(
                query_vector[feature] * vector.get(feature, 0)
                for feature in query_vector
            )
            for job, vector in job_vectors.items()
            if any(kind != "HOUR" for kind, _ in query_vector.keys() & vector.keys())
        }
        assert row["confidence"] == pytest.approx(max(similarities.values()))
        assert row["confidence"] == pytest.approx(similarities[row["guessed_job_id"]])


def test_classifier_separates_cluster_kinds_without_label_leakage(spark, large_sample):
    tables = TableReader(spark, large_sample)
    result_df = cluster_kinds.classify_clusters(tables.logs, tables.runs)
    listed_scores, unlisted_scores = (
        np.array(
            [
                row["job_probability"]
                for row in records(result_df.filter(f"held_out AND {label}"))
            ]
        )
        for label in ("is_listed", "NOT is_listed")
    )
    assert min(len(listed_scores), len(unlisted_scores)) >= 50
    roc_auc = (np.sign(listed_scores[:, None] - unlisted_scores).mean() + 1) / 2
    assert roc_auc >= 0.75

    ends_in_digit = (
        F.col("cluster_instance.cluster_id").rlike("[0-9]$").eqNullSafe(True)
    )
    relabelled_df = cluster_kinds.classify_clusters(
        tables.logs, tables.runs.filter(~ends_in_digit)
    )
    assert tuples(relabelled_df.drop("is_listed")) == tuples(
        result_df.drop("is_listed")
    )


def test_unlisted_job_like_cluster_gets_high_job_probability(spark, tmp_path):
    def make_job_logs(name):
        operations = ("ReadFile", "AppendFile")
        return [
            log_row(by=name, time="2023-06-07 02:00:00", operation=operation)
            for operation in operations
        ]

    def make_interactive_logs(name):
        return [
            log_row(by=name, time=time)
            for time in ("2023-06-07 10:00:00", "2023-06-09", None)
        ]

    job_clusters = [f"{n}job" for n in range(12)]
    interactive_clusters = [f"{n}person" for n in range(12)]
    rows = [row for name in [*job_clusters, 1] for row in make_job_logs(name)]
    rows += [
        row
        for name in [*interactive_clusters, 2]
        for row in make_interactive_logs(name)
    ]
    rows += [
        log_row(by=3, time="never", operation=None, statusCode="-"),
        log_row(properties=None),
    ]
    write_tables(
        tmp_path,
        read_logs=rows,
        job_runs=[run(7, on=name, run_id=0) for name in job_clusters],
    )
    held_out_df = models.cluster_kind_classifier(spark, tmp_path).filter("held_out")
    probabilities = {
        row["cluster_id"]: row["job_probability"] for row in records(held_out_df)
    }
    assert (
        probabilities[make_cluster_id(1)]
        > 0.9
        > 0.1
        > probabilities[make_cluster_id(2)]
    )
    assert 0 <= probabilities[make_cluster_id(3)] <= 1


def test_classifier_returns_default_probability_without_training_data(spark, awkward):
    rows = records(models.cluster_kind_classifier(spark, awkward))
    assert {(row["held_out"], row["job_probability"]) for row in rows} == {(True, 0.5)}


def test_segments_are_compact_and_deterministic(spark, folder):
    rows = records(models.table_usage_segments(spark, folder))
    profile = run_named_sql("table_usage_profile", folder)
    used_tables = [row for row in profile if row["n_reads"] + row["n_writes"]]
    assert sorted(row["table_id"] for row in rows) == sorted(
        row["table_id"] for row in used_tables
    )
    points = np.log1p([[row[name] for name in segments.COUNT_COLUMNS] for row in rows])
    labels = np.array([row["segment"] for row in rows])
    centroids = np.array([points[labels == label].mean(axis=0) for label in labels])
    distances = np.linalg.norm(points - centroids, axis=1)
    assert set(labels) <= set(range(5))
    assert [row["distance"] for row in rows] == pytest.approx(distances)
    assert (distances**2).sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    assert tuples(models.table_usage_segments(spark, folder)) == multiset(rows)


def test_single_used_table_forms_its_own_segment(spark, tmp_path):
    write_tables(
        tmp_path,
        read_logs=[log_row()],
        job_runs=[run(1, on=1)],
        metastore_inventory=[table(1)],
    )
    assert tuples(models.table_usage_segments(spark, tmp_path)) == {
        (1, 1, 0, 1, 0, 0, 0.0): 1
    }


def test_models_converge_before_max_iterations(
    spark, large_sample, monkeypatch, caplog
):
    recorded_fits = []
    original_fit = Estimator.fit

    def record_fit(estimator, df):
        recorded_fits.append((estimator.getMaxIter(), original_fit(estimator, df)))
        return recorded_fits[-1][1]

    monkeypatch.setattr(Estimator, "fit", record_fit)
    models.table_usage_segments(spark, large_sample)
    models.cluster_kind_classifier(spark, large_sample)
    (kmeans_max_iter, kmeans_model), (regression_max_iter, regression_model) = (
        recorded_fits
    )
    assert kmeans_max_iter > 1000 * kmeans_model.summary.numIter
    assert regression_max_iter > 1000 * regression_model.summary.totalIterations
    assert "the fit ended" not in caplog.text


def test_discovers_table_roots_held_out_from_inventory(spark, large_sample):
    def build_location(row, path):
        return (
            f"{row['storage_account']}/{row['storage_container']}".lower() + f"/{path}/"
        )

    def get_folder_prefixes(path):
        return {path[: i + 1] for i, char in enumerate(path) if char == "/"}

    rows = sorted(
        run_named_sql("resolved_locations", large_sample),
        key=lambda row: -row["table_id"],
    )
    rows_with_path = [row for row in rows if row["table_path"]]
    min_id_by_location = {
        build_location(row, row["table_path"]): row["table_id"]
        for row in rows_with_path
    }
    requests = run_named_sql("located_rows", large_sample)
    files = {
        build_location(row, unquote("/".join(row["segments"][2:])))[:-1]
        for row in requests
        if row["access_mode"] and row["storage_container"]
    }
    n_files = Counter(folder for file in files for folder in get_folder_prefixes(file))
    held_out_roots = {
        folder
        for folder, min_id in min_id_by_location.items()
        if min_id % 5 == 0 and n_files[folder]
    }
    unmarked_roots = held_out_roots - {
        build_location(row, unquote(row["table_path"] or "")) for row in requests
    }

    predictions = records(models.table_root_discovery(spark, large_sample))
    predicted_roots = {
        build_location(row, row["root_path"]): (row["n_files"], row["is_hidden"])
        for row in predictions
    }
    assert predicted_roots == {
        folder: (n_files[folder], folder in held_out_roots)
        for folder in predicted_roots
    }
    assert predicted_roots.keys() & min_id_by_location.keys() <= held_out_roots
    inventory_prefixes = {
        folder
        for location in min_id_by_location
        for folder in get_folder_prefixes(location)
    }
    overlapping_roots = [
        root
        for root in predicted_roots
        if root in inventory_prefixes
        or get_folder_prefixes(root) & min_id_by_location.keys()
    ]
    n_true_positives = len(held_out_roots & predicted_roots.keys())
    assert n_true_positives >= 0.9 * len(held_out_roots) >= 90
    assert n_true_positives >= 0.85 * len(overlapping_roots)
    assert len(unmarked_roots & predicted_roots.keys()) >= 0.5 * len(unmarked_roots)


def test_discovers_table_roots_in_layouts_without_markers(spark, tmp_path):
    paths = [
        f"db/t{n}/2023/{month:02}/data.avro" for n in range(1, 8) for month in (5, 6, 6)
    ]
    write_tables(
        tmp_path,
        read_logs=[*map(log_row, paths), log_row(uri=None), log_row("loose.avro")],
        metastore_inventory=map(table, range(1, 7)),
    )
    unregistered = ("lake", "raw", "db/t7", 2, False)
    held_out = ("lake", "raw", "db/t5", 2, True)
    assert tuples(models.table_root_discovery(spark, tmp_path)) == {
        unregistered: 1,
        held_out: 1,
    }
    assert tuples(models.table_root_discovery(spark, tmp_path, None)) == {
        unregistered: 1
    }
