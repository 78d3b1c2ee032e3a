"""Score text quality using metrics from public tokenizers.

A tokenizer produces many short tokens for noise and gibberish, falls back to bytes on broken
encodings, and repeats a few tokens on lists and spam. Each text is scored with the vocabulary that
encodes it in the fewest tokens, so it isn't penalised when one vocabulary lacks its script. The
metrics must fall within the quality band for its language or script. No shuffle is required.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.llm.arrays import let
from laketrail.llm.batches import WordCache, batched_udf, to_struct_array
from laketrail.llm.documents import sanitize_text
from laketrail.llm.vocabularies import Vocabulary
from laketrail.llm.words import (
    NON_ALPHANUMERIC_PATTERN,
    EncodedWords,
    dictionary_encode_words,
    split_on_whitespace,
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"

# Character class for each script. A word's script is determined by its first letter.
SCRIPTS = {
    "latin": r"\p{Latin}",
    "cyrillic": r"\p{Cyrillic}",
    "greek": r"\p{Greek}",
    "arabic": r"\p{Arabic}",
    "hebrew": r"\p{Hebrew}",
    "devanagari": r"\p{Devanagari}",
    "thai": r"\p{Thai}",
    "hangul": r"\p{Hangul}",
    "han": r"[\p{Han}\p{Hiragana}\p{Katakana}]",
    "other": r"\p{L}",
}
NO_SCRIPT = "none"


@dataclass(frozen=True)
class QualityBand:
    """Inclusive thresholds on the ``score_quality`` metrics that a text must meet to be kept."""

    min_letters_per_token: float
    max_byte_fallback_share: float = 0.1
    max_chars_per_token: float = 8.0
    min_token_entropy: float = 3.5
    min_collision_entropy: float = 4.5


# Lookup order is "script/language", "script", then "other". Scripts with poor vocabulary coverage
# have lower entropy, because standalone spaces and UTF-8 lead bytes are frequent tokens.
QUALITY_BANDS = {
    "latin/en": QualityBand(1.45),
    "latin/de": QualityBand(1.45),
    "latin/es": QualityBand(1.3),
    "latin/fr": QualityBand(1.3),
    "latin": QualityBand(1.2),
    "cyrillic": QualityBand(1.2),
    "greek": QualityBand(1.0),
    "arabic": QualityBand(0.9, 0.3),
    "hebrew": QualityBand(0.8, 0.3),
    "devanagari": QualityBand(0.5, 0.6, min_collision_entropy=3.0),
    "thai": QualityBand(0.6, 0.4, min_collision_entropy=3.0),
    "hangul": QualityBand(0.6, 0.5, min_collision_entropy=3.0),
    "han": QualityBand(0.5, 0.6, min_collision_entropy=3.0),
    "other": QualityBand(0.2, 1.0, min_token_entropy=2.0, min_collision_entropy=1.5),
    NO_SCRIPT: QualityBand(1.2),
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_tokens")
_RATE_COLUMNS = (
    "chars_per_token",
    "letters_per_token",
    "byte_fallback_share",
    "token_entropy",
    "collision_entropy",
)


def score_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    bands: Mapping[str, QualityBand] = QUALITY_BANDS,
) -> DataFrame:
    """Return each row's ``doc_id``, metrics and ``kept`` flag, computed from ``text`` and ``lang``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by an 8-gram that repeats within the
    text. ``base_failed`` is true if there are fewer than 20 words, or over 30% are such repeats.

    ``chars_per_token`` counts all characters in words, ``letters_per_token`` only letters and
    digits. ``token_entropy`` is Shannon entropy in bits. ``collision_entropy`` is derived from the
    probability that two tokens are equal, and is nearly independent of length. ``failed_bounds``
    lists the violated bounds of the text's ``band``. A text is kept if it passes both those bounds
    and the base rules.

    A null text is treated as empty: it has no words, has null rates, and isn't kept. A null or
    unknown language falls back to the script's band. Duplicate rows are preserved, other columns
    are ignored, and empty input produces empty output.
    """
    scored_df = _with_quality_scores(
        docs.select("doc_id", "text", "lang"), vocabularies, bands
    )
    nonblank_lines = F.filter(
        F.split(sanitize_text("row.text"), "\n"), lambda line: line.rlike(r"\S")
    )
    n_dup_lines = let(
        nonblank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    return scored_df.select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        n_dup_lines.cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        "base_failed",
        "kept",
        "script",
        "vocabulary",
        "n_tokens",
        *_RATE_COLUMNS,
        "band",
        "failed_bounds",
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    bands: Mapping[str, QualityBand] = QUALITY_BANDS,
) -> DataFrame:
    """Return the rows that pass ``score_quality``, with all their original columns."""
    return _with_quality_scores(docs, vocabularies, bands).where("kept").select("row.*")


def _with_quality_scores(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    bands: Mapping[str, QualityBand],
) -> DataFrame:
    if "other" not in bands:
        raise ValueError('the bands need an entry "other"')
    fields = [
        *(f"{name}: long" for name in _COUNT_COLUMNS),
        *(f"{name}: double" for name in _RATE_COLUMNS),
    ]
    schema = f"struct<script: string, vocabulary: string, {', '.join(fields)}>"
    metrics = batched_udf(lambda: _MetricsCalculator(vocabularies), schema)(
        sanitize_text("text")
    )
    metrics_df = docs.select(F.struct("*").alias("row"), metrics.alias("m")).select(
        "row", "m.*"
    )

    language = F.lower(F.regexp_extract("row.lang", "^[A-Za-z]*", 0))
    lookup_keys = [F.concat("script", F.lit("/"), language), F.col("script")]
    band_name = F.coalesce(
        *[F.when(key.isin(*bands), key) for key in lookup_keys], F.lit("other")
    )
    bands_json = json.dumps({key: asdict(band) for key, band in bands.items()})
    thresholds = F.from_json(F.lit(bands_json), "map<string, map<string, double>>")[
        F.col("band")
    ]

    def check_bound(bound: str) -> Column:
        bound_type, metric = bound.split("_", 1)
        value = F.col(metric)
        return F.when(
            (
                value < thresholds[bound]
                if bound_type == "min"
                else value > thresholds[bound]
            ),
            bound,
        )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        metrics_df.withColumns(
            {"band": band_name, "base_failed": (n_words < MIN_WORDS) | is_repetitive}
        )
        .withColumn(
            "failed_bounds", F.concat_ws(",", *map(check_bound, asdict(bands["other"])))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("failed_bounds") == ""))
    )


class _MetricsCalculator:
    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self._names = pa.array([vocabulary.name for vocabulary in vocabularies])
        self._encoders, self._is_byte = zip(
            *[v.open() for v in vocabularies], strict=True
        )
        self._scripts = pa.array([NO_SCRIPT, *SCRIPTS])
        self._first_letter = regex.compile(
            "|".join(f"({char_class})" for char_class in SCRIPTS.values())
        )
        self._described = WordCache(self._describe)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = dictionary_encode_words(*split_on_whitespace(texts))
        letter_counts, symbol_counts, script_ids, *token_ids = self._described(
            words.vocabulary
        ).flatten()
        encodings = zip(token_ids, self._is_byte, strict=True)
        vocab_metrics = np.array(
            [
                _compute_token_metrics(words.expand(ids), is_byte)
                for ids, is_byte in encodings
            ]
        )
        best_vocab = vocab_metrics[:, 0].argmin(axis=0)
        n_tokens, n_byte_tokens, entropy, collision_entropy = vocab_metrics[
            best_vocab, :, np.arange(len(texts))
        ].T
        word_chars = words.total(pc.utf8_length(words.vocabulary))

        def null_if_empty(values: np.ndarray) -> pa.Array:
            return pa.array(values, mask=n_tokens == 0)

        return to_struct_array(
            script=self._main_scripts(
                words, script_ids.to_numpy(), letter_counts.to_numpy()
            ),
            vocabulary=self._names.take(best_vocab),
            n_words=words.counts(),
            word_chars=word_chars,
            n_symbols=words.total(symbol_counts),
            n_repeat_words=_count_repeated_words(words),
            n_tokens=n_tokens.astype(np.int64),
            chars_per_token=null_if_empty(word_chars / n_tokens.clip(1)),
            letters_per_token=null_if_empty(
                words.total(letter_counts) / n_tokens.clip(1)
            ),
            byte_fallback_share=null_if_empty(n_byte_tokens / n_tokens.clip(1)),
            token_entropy=null_if_empty(entropy),
            collision_entropy=null_if_empty(collision_entropy),
        )

    def _describe(self, words: pa.Array) -> pa.Array:
        strings = words.to_pylist()
        matches = map(self._first_letter.search, strings)
        token_ids = [
            pa.array(encode(strings), pa.list_(pa.int32())) for encode in self._encoders
        ]
        return to_struct_array(
            letters=pc.utf8_length(
                pc.replace_substring_regex(words, NON_ALPHANUMERIC_PATTERN, "")
            ),
            symbols=pc.count_substring_regex(words, SYMBOLS),
            script=np.array(
                [match.lastindex if match else 0 for match in matches], np.int8
            ),
            **{f"ids_{index}": ids for index, ids in enumerate(token_ids)},
        )

    def _main_scripts(
        self, words: EncodedWords, script_ids: np.ndarray, letter_counts: np.ndarray
    ) -> pa.Array:
        """Return each text's dominant script by letter count."""
        shape = len(words.counts()), len(self._scripts)
        flat_indices = words.rows() * shape[1] + script_ids[words.codes]
        weights = (letter_counts * (script_ids > 0))[words.codes]
        letters_per_script = np.bincount(
            flat_indices, weights, shape[0] * shape[1]
        ).reshape(shape)
        return self._scripts.take(letters_per_script.argmax(axis=1))


def _compute_token_metrics(
    token_ids: pa.ListArray, is_byte: np.ndarray
) -> list[np.ndarray]:
    """Return each text's token count, byte token count, Shannon entropy and collision entropy."""
    n_tokens = token_ids.value_lengths().to_numpy().astype(np.int64)
    keys = (
        np.repeat(np.arange(len(n_tokens)) * len(is_byte), n_tokens) + token_ids.values
    )
    keys, counts = np.unique(keys, return_counts=True)
    rows, ids = np.divmod(keys, len(is_byte))

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(n_tokens))

    token_probs = counts / n_tokens[rows]
    # Smooth with one extra pair of equal tokens, so the entropy is finite when no token repeats.
    collision_probs = (sum_by_row(counts * (counts - 1)) + 2) / (
        n_tokens * (n_tokens - 1) + 2
    )
    entropy = sum_by_row(-token_probs * np.log2(token_probs))
    return [
        n_tokens,
        sum_by_row(counts * is_byte[ids]),
        entropy,
        np.log2(1 / collision_probs),
    ]


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count each text's words in repeated n-grams, found by hash and verified word by word."""
    rows, codes = words.rows(), words.codes
    n_windows = max(len(codes) - REPEAT_WINDOW + 1, 0)
    columns = [
        rows[:n_windows],
        *(codes[i : i + n_windows] for i in range(REPEAT_WINDOW)),
    ]
    hashes = np.zeros(n_windows, np.int64)
    for column in columns:
        hashes *= 0x2545F4914F6CDD1D
        hashes += column
    in_same_text = rows[:n_windows] == rows[REPEAT_WINDOW - 1 :]
    sorted_hashes = np.sort(hashes)
    is_candidate = (
        pd.Series(hashes)
        .isin(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
        .to_numpy()
    )
    starts = np.flatnonzero(is_candidate & in_same_text)
    windows = pd.DataFrame({i: column[starts] for i, column in enumerate(columns)})
    starts = starts[windows.duplicated(keep=False).to_numpy(bool)]
    is_repeated = np.zeros(len(codes), bool)
    for i in range(REPEAT_WINDOW):
        is_repeated[starts + i] = True
    return np.bincount(rows[is_repeated], minlength=len(words.counts()))
