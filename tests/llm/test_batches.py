"""Tests for the helpers that limit per-task memory usage."""

import pyarrow as pa
import pyarrow.compute as pc

from laketrail.llm import batches
from laketrail.llm.words import tokenize_normalized


def test_slices_cover_all_rows_and_split_after_oversized_row():
    texts = pa.array(["a", "b" * 3 * batches.TARGET_SLICE_SIZE, *[""] * 20_000])
    bounds = list(batches.iter_slice_bounds(texts))
    assert bounds[0] == (0, 2)
    assert [row for start, end in bounds for row in range(start, end)] == list(
        range(len(texts))
    )
    assert (
        max(end - start for start, end in bounds)
        <= batches.TARGET_SLICE_SIZE // batches.ROW_OVERHEAD
    )


def test_word_cache_computes_each_word_once_until_full(monkeypatch):
    computed_words = []

    def upper(words):
        computed_words.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = batches.WordCache(upper)
    for words in ("ab", "cba", "a"):
        assert cache(pa.array(list(words))).to_pylist() == list(words.upper())
    assert computed_words == list("abc")
    monkeypatch.setattr(batches, "MEMO_BYTES", 0)
    assert cache(pa.array(["a"])).to_pylist() == ["A"]
    assert computed_words == list("abca")


def test_tokenizer_normalizes_case_and_unicode():
    words = tokenize_normalized(
        pa.array(["skipped", "It's ﬁne,ÉTÉ — 漢字ok", "", "?!", "a_b"])[1:]
    )
    tokens = words.vocabulary.take(words.codes).to_pylist()
    assert tokens == ["it", "s", "fine", "e\u0301te\u0301", "漢", "字", "ok", "a", "b"]
    assert words.counts().tolist() == [7, 0, 0, 2]
