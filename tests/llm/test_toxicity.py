"""Test the classifier chain on held-out texts. All abusive words and labels are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from laketrail.llm import queries, toxicity
from laketrail.llm.toxicity import (
    TrainingConfig,
    fit_chain,
    score_toxicity,
    sample_training_data,
)
from tests.comparing import records, tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_rows, write_table

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "rude": pa.int32(), "toxic": pa.int32()}
)
CATEGORIES = ["rude", "toxic"]


def made_up(seed: int) -> tuple[str, dict]:
    """Generate a synthetic text and its labels. A text is toxic if it is rude or threatening."""
    is_rude, is_threat = seed % 5 == 0, seed % 7 == 0
    text = (
        generate_text(seed, 40) + " Grobnak!" * 2 * is_rude + " zorch" * 2 * is_threat
    )
    return text, {
        "doc_id": seed,
        "rude": int(is_rude),
        "toxic": int(is_rude or is_threat),
    }


@pytest.fixture
def fit(documents, stored):
    def train_chain(texts, labels, config=toxicity.DEFAULT_TRAINING):
        tables = documents(texts), stored(list(labels), LABELS_SCHEMA)
        sample = sample_training_data(*tables, CATEGORIES, config)
        return fit_chain(sample, CATEGORIES, config)

    return train_chain


@pytest.fixture
def fits(monkeypatch) -> list[tuple]:
    """Capture the features, upstream probabilities and labels of each `fit_logistic` call."""
    calls, fit_logistic = [], toxicity.fit_logistic

    def record_call(*args):
        calls.append(args[:3])
        return fit_logistic(*args)

    monkeypatch.setattr(toxicity, "fit_logistic", record_call)
    return calls


def test_chain_learns_each_category_and_uses_upstream_predictions(documents, fit):
    chain = fit(*zip(*map(made_up, range(400))))
    assert chain.accuracy == {"rude": 1, "toxic": 1}
    assert chain.models["toxic"].earlier[0] > 0
    held_out_df = documents((seed, made_up(seed)[0]) for seed in range(1000, 1100))
    for row in records(score_toxicity(held_out_df, chain)):
        labels = made_up(row["doc_id"])[1]
        assert (row["p_rude"] > 0.5, row["toxic"]) == (labels["rude"], labels["toxic"])
        assert 0 <= row["score"] == row["p_toxic"] <= 1


def test_downstream_model_trains_on_out_of_fold_predictions(fit, fits):
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(40)) for _ in range(300)]
    fit(texts, ({"doc_id": i, "rude": i % 2, "toxic": i % 2} for i in range(300)))
    features, upstream_probs, labels = fits[-1]
    empty_probs = upstream_probs[:, :0]
    overfit_model = toxicity.fit_logistic(features, empty_probs, labels, 4096, 0.01)
    assert (
        np.mean((overfit_model.predict(features, empty_probs) > 0.5) == labels) > 0.95
    )
    assert np.mean((upstream_probs[:, 0] > 0.5) == labels) < 0.65


def test_training_sample_respects_row_and_feature_limits(fit, fits):
    texts, labels = zip(*map(made_up, range(200)))
    fit(texts, labels, TrainingConfig(max_rows=50))
    assert fits[-1][0].n_rows == 50
    fit(texts, labels, TrainingConfig(max_features=1000))
    assert 900 < len(fits[-1][0].values) <= 1000


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample, tmp_path):
    large_sample = sample.with_name("sf0.1")
    labels = read_rows(large_sample, "labels")
    (tmp_path / "documents.parquet").symlink_to(large_sample / "documents.parquet")
    write_table(
        tmp_path / "labels.parquet",
        [row for row in labels if row["doc_id"] % 4],
        LABELS_SCHEMA,
    )
    scores = records(queries.query_toxicity_scores(spark, str(tmp_path)))
    predictions = {row["doc_id"]: row["toxic"] for row in scores}
    assert len(predictions) == len(read_rows(large_sample, "documents"))
    held_out = [row for row in labels if row["doc_id"] % 4 == 0]
    confusion = Counter((row["toxic"], predictions[row["doc_id"]]) for row in held_out)
    assert confusion[1, True] > 0.85 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, True] < 0.01 * confusion[0, False]


def test_training_and_scoring_handle_edge_case_rows(documents, fit):
    texts, labels = zip(*map(made_up, range(200)))
    edge_cases = [(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    extra_labels = [{"doc_id": doc_id, "toxic": 0} for doc_id, _ in edge_cases]
    extra_labels += [
        {"doc_id": None, "toxic": 1},
        {"doc_id": 5, "toxic": 0},
        {"doc_id": 9999},
    ]
    chain = fit(
        [*texts, *edge_cases, (0, texts[0]), (None, texts[0])], [*labels, *extra_labels]
    )
    long_text = " ".join(made_up(5 * seed)[0] for seed in range(10_000))
    docs = documents(
        [
            *edge_cases,
            (None, texts[5]),
            (None, texts[5]),
            (1, long_text),
            (2, generate_text(1, 400_000)),
        ]
    )
    assert tuples(score_toxicity(docs, chain).select("doc_id", "toxic")) == {
        **{(doc_id, False): 1 for doc_id, _ in edge_cases},
        **{(None, True): 2, (1, True): 1, (2, False): 1},
    }


def test_empty_training_set_flags_no_documents(documents, fit):
    chain = fit([], [])
    assert chain.accuracy == {"rude": None, "toxic": None}
    assert tuples(score_toxicity(documents(["zorch"]), chain)) == {
        (0, False, 0, 0, 0): 1
    }
    assert score_toxicity(documents([]), chain).collect() == []
