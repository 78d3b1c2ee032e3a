"""Score texts by toxicity category with a classifier chain (Read et al., 2011).

Each category has a linear model over word features and the probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so later models weight
them by how well they generalize to unseen text. The chain is fitted on a bounded sample of labelled
documents. Scoring reads each text in full and requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.llm.batches import (
    batched_udf,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from laketrail.llm.documents import sanitize_text
from laketrail.llm.linear import SparseFeatures, LinearModel, fit_logistic
from laketrail.llm.words import tokenize_normalized, hash_words
from laketrail.sources.scratch import materialize

# Decision thresholds to evaluate. Ties are broken in favour of the first listed.
CANDIDATE_THRESHOLDS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.15, 0.85)

# Keywords that assign a subcategory to texts already labelled toxic.
SEED_WORDS = {
    "insult": "clown dumb fool idiot idiots imbecile jerk loser moron stupid",
    "contempt": "disgusting filth garbage pathetic scum trash vermin vile worthless",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit",
    "threat": "beat burn choke destroy hurt kill murder shoot stab strangle",
}

# The sample size is capped because its ids and labels are broadcast.
MAX_SAMPLE_ROWS = 1_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting a classifier chain.

    The sample is the first ``max_rows`` labelled ids in hash order, truncated once the sum of
    distinct words per text reaches ``max_features``. This bounds training memory, at about 40 bytes
    per feature. Each model has weights for at most ``max_words`` words.
    """

    max_rows: int = 20_000
    max_features: int = 5_000_000
    max_words: int = 4096
    folds: int = 5
    penalty: float = 0.01

    def __post_init__(self):
        if not 0 < self.max_rows <= MAX_SAMPLE_ROWS or self.folds < 2:
            raise ValueError(
                f"a sample has 1 to {MAX_SAMPLE_ROWS} rows, in at least 2 folds"
            )


DEFAULT_TRAINING = TrainingConfig()


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category ``models`` in chain order, with their out-of-fold ``accuracy``.

    ``threshold`` is the decision threshold with the best out-of-fold F1 for the last category.
    """

    models: Mapping[str, LinearModel]
    accuracy: Mapping[str, float | None]
    threshold: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict per-category probabilities for each text."""
        vocabulary = np.concatenate([model.words for model in self.models.values()])
        features = _extract_features(texts, vocabulary)
        chain_probs = np.zeros((len(texts), 0))
        for model in self.models.values():
            chain_probs = np.column_stack(
                [chain_probs, model.predict(features, chain_probs)]
            )
        return to_struct_array(**dict(zip(self.models, chain_probs.T, strict=True)))


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = DEFAULT_TRAINING,
) -> DataFrame:
    """Return ``text`` and the 0/1 ``categories`` for a bounded sample of labelled ``doc_id``s.

    A null label means unknown, and multiple labels for one id resolve to the maximum. Rows with a
    null id, null text or no labels are unusable for training and are dropped.
    """
    grouped_labels = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
    doc_labels = grouped_labels.agg(
        *[F.max(F.col(name).cast("int")).alias(name) for name in categories]
    )
    ordered_labels = doc_labels.dropna("all", subset=list(categories)).orderBy(
        F.xxhash64("doc_id")
    )
    sampled_labels = F.broadcast(ordered_labels.limit(config.max_rows))
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull())
    return texts.join(sampled_labels, "doc_id").drop("doc_id")


def with_seeded_categories(
    sample: DataFrame, label_col: str, seed_words: Mapping[str, str] = SEED_WORDS
) -> DataFrame:
    """Derive subcategory labels from a single binary ``label_col``.

    A positive text is assigned to every category for which it contains a seed word. Models trained
    on these labels also learn words that co-occur with the seeds.
    """

    def derive_label(words: str) -> Column:
        has_seed = F.col("text").rlike(rf"(?iU)\b(?:{'|'.join(words.split())})\b")
        return F.when(F.col(label_col) == 1, has_seed.cast("int")).otherwise(
            F.col(label_col)
        )

    return sample.withColumns(
        {name: derive_label(words) for name, words in seed_words.items()}
    )


def fit_chain(
    sample: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = DEFAULT_TRAINING,
) -> ClassifierChain:
    """Fit one model per category, in order, on rows of ``text`` and 0, 1 or null labels.

    Texts are deduplicated, keeping the maximum of each label, to prevent leakage across folds. A
    category with no positive examples is never predicted, so an empty sample flags nothing.
    """
    examples = _collect_examples(sample, categories, config)
    features = _to_sparse_matrix(examples["features"].combine_chunks())
    fold_ids = examples["digest"].to_numpy() % config.folds
    all_labels = [examples[f"label_{i}"].to_numpy() for i in range(len(categories))]
    del examples

    def fit(labels: np.ndarray, chain_probs: np.ndarray) -> LinearModel:
        return fit_logistic(
            features, chain_probs, labels, config.max_words, config.penalty
        )

    models, accuracy, chain_probs = {}, {}, np.zeros((len(fold_ids), 0))
    for name, labels in zip(categories, all_labels, strict=True):
        out_of_fold_probs = np.zeros(len(fold_ids))
        for holdout_mask in (fold_ids == fold for fold in range(config.folds)):
            model = fit(np.where(holdout_mask, np.nan, labels), chain_probs)
            out_of_fold_probs[holdout_mask] = model.predict(features, chain_probs)[
                holdout_mask
            ]
        models[name] = fit(labels, chain_probs)
        is_correct = ((out_of_fold_probs >= 0.5) == labels)[~np.isnan(labels)]
        accuracy[name] = float(is_correct.mean()) if len(is_correct) else None
        chain_probs = np.column_stack([chain_probs, out_of_fold_probs])
    return ClassifierChain(
        models, accuracy, _best_threshold(chain_probs[:, -1], all_labels[-1])
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``toxic`` flag, ``score`` and ``p_<category>`` probabilities.

    The score is the probability of the chain's last category, which uses all the others as inputs.
    ``threshold`` defaults to the chain's threshold. Null text is treated as empty and scored like
    any text with no in-vocabulary words. Duplicate rows are preserved, extra columns are ignored,
    and empty input produces empty output.
    """
    threshold = chain.threshold if threshold is None else threshold
    return_type = f"struct<{', '.join(f'`{name}`: double' for name in chain.models)}>"
    predictions = batched_udf(lambda: chain.predict, return_type)(sanitize_text("text"))
    probabilities = {name: F.col("predicted")[name] for name in chain.models}
    score = probabilities[list(chain.models)[-1]]
    return docs.select("doc_id", predictions.alias("predicted")).select(
        "doc_id",
        (score >= threshold).alias("toxic"),
        score.alias("score"),
        *[column.alias(f"p_{name}") for name, column in probabilities.items()],
    )


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    def f1_score(threshold: float) -> float:
        true_positives, false_positives = (
            (scores[labels == label] >= threshold).sum() for label in (1, 0)
        )
        return (
            2
            * true_positives
            / max((labels == 1).sum() + true_positives + false_positives, 1)
        )

    return max(CANDIDATE_THRESHOLDS, key=f1_score)


def _collect_examples(
    sample: DataFrame, categories: Sequence[str], config: TrainingConfig
) -> pa.Table:
    """Collect the ``digest``, ``features`` and labels of distinct texts, up to the configured limits."""
    features_udf = batched_udf(
        lambda: _extract_feature_lists, "array<struct<word: long, value: float>>"
    )
    labels = {
        f"label_{i}": F.col(name).cast("double") for i, name in enumerate(categories)
    }
    featurized = sample.select(
        F.xxhash64("text").alias("digest"),
        features_udf(sanitize_text("text")).alias("features"),
        *[label.alias(name) for name, label in labels.items()],
    )
    deduplicated = featurized.groupBy("digest").agg(
        F.first("features").alias("features"),
        *[F.max(name).alias(name) for name in labels],
    )
    examples = materialize(deduplicated.withColumn("size", F.size("features")))
    sizes = (
        examples.select("digest", "size")
        .orderBy("digest")
        .limit(config.max_rows)
        .toArrow()
    )
    n_within_limit = int(
        (np.cumsum(sizes["size"].to_numpy()) <= config.max_features).sum()
    )
    max_digest = sizes["digest"][n_within_limit - 1].as_py() if n_within_limit else None
    return (
        examples.filter(F.col("digest") <= F.lit(max_digest))
        .toArrow()
        .sort_by("digest")
    )


def _extract_features(
    texts: pa.Array, allowed_hashes: np.ndarray | None = None
) -> SparseFeatures:
    """Compute the square root of each relative term frequency, to normalize for text length."""
    words = tokenize_normalized(texts)
    hashes, columns = np.unique(
        hash_words(words.vocabulary).view(np.int64), return_inverse=True
    )
    rows, columns = words.rows(), columns[words.codes]
    if allowed_hashes is not None:
        is_allowed = np.isin(hashes, allowed_hashes)[columns]
        rows = rows[is_allowed]
        columns = columns[is_allowed]
    flat_indices, counts = np.unique(rows * len(hashes) + columns, return_counts=True)
    rows, columns = np.divmod(flat_indices, max(len(hashes), 1))
    values = np.sqrt(counts / words.counts()[rows]).astype(np.float32)
    return SparseFeatures(len(texts), hashes, rows, columns, values)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = _extract_features(texts)
    entries = to_struct_array(
        word=features.words[features.columns], value=features.values
    )
    return to_list_array(
        lengths_to_offsets(np.bincount(features.rows, minlength=len(texts))), entries
    )


def _to_sparse_matrix(feature_lists: pa.ListArray) -> SparseFeatures:
    hashes, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    vocabulary = np.sort(pa.array(hashes).unique().to_numpy())
    rows = np.repeat(
        np.arange(len(feature_lists), dtype=np.int32),
        feature_lists.value_lengths().to_numpy(),
    )
    columns = np.searchsorted(vocabulary, hashes).astype(np.int32)
    return SparseFeatures(len(feature_lists), vocabulary, rows, columns, values)
