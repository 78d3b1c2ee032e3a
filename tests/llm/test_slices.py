"""Property-based tests for executor-side batch functions on small Arrow batches, without Spark."""

from functools import partial

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from laketrail.llm import decontamination, pieces, quality, simhash, toxicity
from laketrail.llm.vocabularies import load_vocabularies

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\t", "▁", "a ", "a b c d ", "The", "é", "漢", "😀", "#"]
)
TEXTS = st.lists(TEXT_FRAGMENTS | st.text(max_size=3), max_size=20).map("".join)

BATCH_FUNCTION_FACTORIES = {
    "fingerprints": lambda: partial(simhash._compute_fingerprints, shingle_words=3),
    "seeds": lambda: partial(
        decontamination._build_seeded_blocks,
        tolerance=decontamination.DEFAULT_TOLERANCE,
        cells=None,
    ),
    "measures": lambda: quality._MetricsCalculator(load_vocabularies()),
    "features": lambda: toxicity._extract_feature_lists,
    "tokens": lambda: pieces._Encoder(pieces.load_model(), threads=2),
}


def on_any_slice(check):
    property_test = given(st.lists(TEXTS, min_size=1, max_size=5))(check)
    with_examples = example([""])(
        example([" ", "?"])(example(["a", "", "b"])(property_test))
    )
    return settings(max_examples=150, database=None, deadline=None, derandomize=True)(
        with_examples
    )


@pytest.mark.parametrize("name", BATCH_FUNCTION_FACTORIES)
def test_batch_results_match_single_row_results(name):
    batch_fn = BATCH_FUNCTION_FACTORIES[name]()
    single_row_fn = BATCH_FUNCTION_FACTORIES[name]()

    @on_any_slice
    def check(texts):
        actual = batch_fn(pa.array(["cut off", *texts])[1:]).to_pylist()
        assert actual == [single_row_fn(pa.array([text]))[0].as_py() for text in texts]

    check()


def test_token_ids_match_sentencepiece_for_arbitrary_text():
    encode = BATCH_FUNCTION_FACTORIES["tokens"]()
    reference = SentencePieceProcessor(model_proto=pieces.load_model().proto)

    @on_any_slice
    def check(texts):
        for text, row in zip(texts, encode(pa.array(texts)).to_pylist(), strict=True):
            assert row["token_ids"] == reference.encode(text)
            assert row["parity"] and row["round_trip"] == (
                pieces.SPACE_MARKER not in text
            )

    check()
