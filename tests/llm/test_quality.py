"""Tests for word and token metrics against a Python reference. Low-quality texts are synthetic."""

import base64
import math
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from laketrail.llm import queries
from laketrail.llm.quality import (
    QUALITY_BANDS,
    QualityBand,
    drop_low_quality,
    score_quality,
)
from laketrail.llm.vocabularies import load_vocabularies
from tests.comparing import records, tuples
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text, read_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

RUSSIAN_TEXT = """Вчера вечером мы долго гуляли по старому городу, разговаривали о книгах и музыке, а
потом зашли в маленькое кафе на набережной, где хозяин угостил нас горячим чаем с пирогами."""
CHINESE_TEXT = """昨天 晚上 我们 在 老城 散步 了 很久 谈论 书籍 和 音乐 然后 走进 河边 一家 小 咖啡馆
老板 请 大家 喝 热茶 还 讲 了 许多 年轻 时 旅行 的 故事"""


def plain_base(text: str | None) -> tuple:
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_indices = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_indices) > 30 * len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_indices),
        failed,
    )


def collect_quality_scores(docs, vocabularies=None, bands=QUALITY_BANDS) -> list[dict]:
    rows = records(score_quality(docs, vocabularies or load_vocabularies(), bands))
    return sorted(rows, key=lambda row: row["doc_id"])


def test_base_metrics_match_reference_on_edge_cases(documents):
    eight_words = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        eight_words,
        eight_words,
        f"{eight_words}\n{eight_words}",
        "a " * 9,
        "a\na\r\na\n \n \n#|<\n#|<",
    ]
    texts += [
        f"{generate_text(1, 15)} {generate_text(n, n)} {generate_text(1, 15)}"
        for n in (69, 70)
    ]
    texts += [generate_text(2, 19), generate_text(2, 20), generate_text(3, 200_000) * 2]
    rows = collect_quality_scores(documents(texts))
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in rows] == list(
        map(plain_base, texts)
    )
    assert not any(row["kept"] for row in rows if row["base_failed"])
    assert (rows[0]["script"], rows[0]["n_tokens"], rows[0]["chars_per_token"]) == (
        "none",
        0,
        None,
    )


def test_keeps_clean_and_rejects_low_quality_sample_documents(spark, sample):
    rows = {
        row["doc_id"]: row
        for row in records(queries.query_quality_scores(spark, str(sample)))
    }
    for doc in read_rows(sample, "documents"):
        assert tuple(rows[doc["doc_id"]][name] for name in BASE_COLUMNS) == plain_base(
            doc["text"]
        )
    labeled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in read_rows(sample, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labeled_rows
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 5 * confusion_matrix[0, True]


def test_token_metrics_match_reference(documents):
    text = f"{generate_text(1, 50)} 🦩, x2!"
    vocabulary = load_vocabularies()[0]
    tokenizer = SentencePieceProcessor(model_proto=vocabulary.content)
    ids = tokenizer.encode(text)
    counts, n_tokens = Counter(ids).values(), len(ids)
    collision_prob = (sum(n * (n - 1) for n in counts) + 2) / (
        n_tokens * (n_tokens - 1) + 2
    )
    expected = {
        "n_tokens": n_tokens,
        "chars_per_token": len(text.replace(" ", "")) / n_tokens,
        "letters_per_token": sum(map(str.isalnum, text)) / n_tokens,
        "byte_fallback_share": 4 / n_tokens,
        "token_entropy": -sum(n / n_tokens * math.log2(n / n_tokens) for n in counts),
        "collision_entropy": -math.log2(collision_prob),
    }
    (row,) = collect_quality_scores(documents([text]), [vocabulary])
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_low_quality_texts_fail_expected_thresholds(documents):
    rng = random.Random(1)
    random_chunks = [rng.randbytes(8) for _ in range(60)]
    cases = {
        "min_letters_per_token": (
            base64.b85encode(chunk).decode() for chunk in random_chunks
        ),
        "max_byte_fallback_share": (
            w + chr(0xE000 + ord(w[0])) for w in generate_text(1, 60).split()
        ),
        "min_collision_entropy": (f"{word} |" for word in generate_text(1, 60).split()),
        "min_token_entropy": rng.choices(["buy", "cheap", "now", "best", "deal"], k=60),
    }
    for bound, row in zip(
        cases,
        collect_quality_scores(documents(map(" ".join, cases.values()))),
        strict=True,
    ):
        assert (row["base_failed"], row["kept"]) == (False, False)
        assert bound in row["failed_bounds"].split(",")


def test_selects_band_by_language_with_script_fallback(stored):
    english_text = generate_text(1, 60)
    cases = [
        (english_text, "EN-us", "latin/en", False),
        (english_text, None, "latin", True),
        (english_text, "fi", "latin", True),
        (RUSSIAN_TEXT, "en", "cyrillic", True),
        (CHINESE_TEXT, "zh", "han", True),
    ]
    rows = [
        {"doc_id": i, "text": case[0], "lang": case[1]} for i, case in enumerate(cases)
    ]
    scored_rows = collect_quality_scores(
        stored(rows, DOCUMENTS_SCHEMA),
        bands=QUALITY_BANDS | {"latin/en": QualityBand(20)},
    )
    assert [(row["band"], row["kept"]) for row in scored_rows] == [
        case[2:] for case in cases
    ]


def test_filter_preserves_schema_and_passing_rows(documents):
    clean_rows = [
        (None, generate_text(1, 60)),
        (70, generate_text(2, 60)),
        (70, generate_text(2, 60)),
    ]
    filtered_df = drop_low_quality(
        documents([*EDGE_CASE_TEXTS, *clean_rows]), load_vocabularies()
    )
    assert filtered_df.dtypes == documents(clean_rows).dtypes
    assert tuples(filtered_df) == tuples(documents(clean_rows))
    assert (
        filtered_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_handles_empty_input(documents):
    assert collect_quality_scores(documents([])) == []
    assert drop_low_quality(documents([]), load_vocabularies()).count() == 0
