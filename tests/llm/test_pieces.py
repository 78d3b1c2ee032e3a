"""Tests for parity between the rebuilt tokenizers and SentencePiece."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from laketrail.llm import pieces, queries, vocabularies
from tests.comparing import records, tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_rows

SPACE_PADDED_TEXTS = [" " * width + "a" + " " * width for width in range(40)]


def published(proto):
    """Leave the published model unchanged."""


def unigram(proto):
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    rng = random.Random(1)
    for piece in proto.pieces[259:]:
        piece.score = -5 - 10 * rng.random()


def normalising(proto):
    nfkc_proto = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    spec = proto.normalizer_spec
    spec.precompiled_charsmap = ModelProto.FromString(
        nfkc_proto
    ).normalizer_spec.precompiled_charsmap
    spec.remove_extra_whitespaces = True


def without_bytes_or_prefix(proto):
    del proto.pieces[3:259]
    proto.trainer_spec.byte_fallback = proto.normalizer_spec.add_dummy_prefix = False


def with_phrases_and_symbols(proto):
    proto.pieces.add(piece="▁of▁the", score=-1)
    proto.pieces.add(piece="<|endoftext|>", type=ModelProto.SentencePiece.USER_DEFINED)


@pytest.fixture(
    params=[
        published,
        unigram,
        normalising,
        without_bytes_or_prefix,
        with_phrases_and_symbols,
    ]
)
def model(request, tmp_path):
    """Return a variant of the published model to cover settings used by other models."""
    model_path = vocabularies.resolve_tokenizer_path(vocabularies.PIECE_MODEL)
    proto = ModelProto.FromString(model_path.read_bytes())
    request.param(proto)
    (tmp_path / "changed.model").write_bytes(proto.SerializeToString())
    return pieces.load_model(tmp_path / "changed.model")


def test_standalone_rebuilt_tokenizer_matches_sentencepiece(model):
    reference = SentencePieceProcessor(model_proto=model.proto)
    rebuilt = pieces.build_tokenizer(ModelProto.FromString(model.proto))
    for text in [generate_text(1, 300), "of the  Größe, ﬁn 😀\tend<|endoftext|>", ""]:
        assert rebuilt.encode(text).ids == reference.encode(text)
    assert rebuilt.decode(reference.encode(generate_text(1, 300))) == generate_text(
        1, 300
    )


def test_token_ids_and_round_trips_match_sentencepiece(documents, model):
    reference = SentencePieceProcessor(model_proto=model.proto)
    texts = [
        generate_text(1, 300),
        "one of the best",
        *EDGE_CASE_TEXTS[:-1],
        *SPACE_PADDED_TEXTS[:3],
    ]
    rows = records(pieces.encode_documents(documents(texts), model).orderBy("doc_id"))
    for text, row in zip(texts, rows, strict=True):
        ids = reference.encode(text or "")
        assert (row["token_ids"], row["n_tokens"]) == (ids, len(ids))
        assert row["round_trip"] == (reference.decode(ids) == (text or ""))
    assert rows[0]["parity"] and rows[1]["parity"]


def test_decoding_arbitrary_ids_matches_sentencepiece(stored, model):
    reference = SentencePieceProcessor(model_proto=model.proto)
    rng = random.Random(2)
    id_pool = [*range(400), *[0, 1, 2, reference.piece_to_id("▁")] * 40]
    id_lists = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(500)]
    edge_cases = {None: [], (None, -1, 10**6): [0, 0, 0]}
    schema = pa.schema({"ids": pa.list_(pa.int32())})
    ids_df = stored([{"ids": ids} for ids in [*id_lists, *edge_cases]], schema)
    for ids, text in tuples(ids_df.select("ids", pieces.decode("ids", model))):
        assert text == reference.decode(list(edge_cases.get(ids, ids)))


def test_sample_matches_sentencepiece_and_round_trips(spark, sample):
    reference = SentencePieceProcessor(model_proto=pieces.load_model().proto)
    docs = read_rows(sample, "documents")
    expected = {doc["doc_id"]: reference.encode(doc["text"]) for doc in docs}
    rows = records(queries.token_ids(spark, str(sample)))
    assert {row["doc_id"]: row["token_ids"] for row in rows} == expected
    assert all(row["parity"] and row["round_trip"] for row in rows)


def test_encodes_long_texts_repeated_spaces_and_duplicate_rows(documents):
    model = pieces.load_model()
    reference = SentencePieceProcessor(model_proto=model.proto)
    texts = [generate_text(1, 400_000), EDGE_CASE_TEXTS[-1], *SPACE_PADDED_TEXTS]
    rows = records(
        pieces.encode_documents(documents([*texts, *[(None, "a b")] * 2]), model)
    )
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "a b" if row["doc_id"] is None else texts[row["doc_id"]]
        assert row["round_trip"] and row["token_ids"] == reference.encode(text)
    assert pieces.encode_documents(documents([]), model).collect() == []


def test_rejects_unsupported_model_type():
    proto = ModelProto.FromString(pieces.load_model().proto)
    proto.trainer_spec.model_type = TrainerSpec.CHAR
    with pytest.raises(ValueError, match="unigram and BPE"):
        pieces.build_tokenizer(proto)
