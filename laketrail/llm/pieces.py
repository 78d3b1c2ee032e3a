"""Encode and decode texts with a SentencePiece model, using the ``tokenizers`` library.

The model's protobuf is converted to a ``Tokenizer``. Each task encodes its uncached words in one
multithreaded batch, and validates every normalised text and every newly encoded word against the
reference SentencePiece implementation.
"""

import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from laketrail.llm.batches import (
    WordCache,
    batched_udf,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from laketrail.llm.documents import sanitize_text
from laketrail.llm.vocabularies import (
    PIECE_MODEL,
    read_vocabulary,
    resolve_tokenizer_path,
)
from laketrail.llm.words import EncodedWords, dictionary_encode_words

SPACE_MARKER = "▁"

# Uncached words are concatenated into runs of this size, since the per-input overhead exceeds the
# cost of a single word's merges.
WORDS_PER_RUN = 64

_PIECE = ModelProto.SentencePiece
_ENCODED_SCHEMA = "struct<token_ids: array<int>, n_tokens: long, parity: boolean, round_trip: boolean>"


@dataclass(frozen=True)
class PieceModel:
    """The model data that a task needs, as plain serialisable values.

    ``bare_proto`` is the model without its normaliser. ``surfaces`` holds the decoded bytes of each
    token id, and ``openings`` the decoded bytes at the start of a text. ``cuts_at_spaces`` is true
    if no piece crosses a word boundary.
    """

    proto: bytes
    bare_proto: bytes
    tokenizer_json: str
    surfaces: tuple[bytes, ...]
    openings: tuple[bytes, ...]
    unknown_id: int
    cuts_at_spaces: bool
    trims_spaces: bool


def load_model(path: str | Path | None = None) -> PieceModel:
    """Load a unigram or BPE model file, defaulting to the one in ``TOKENIZER_DIR``."""
    model_bytes = read_vocabulary(path or resolve_tokenizer_path(PIECE_MODEL))
    proto = ModelProto.FromString(model_bytes)
    bare_proto = ModelProto(pieces=proto.pieces, trainer_spec=proto.trainer_spec)
    bare_proto.normalizer_spec.add_dummy_prefix = (
        bare_proto.normalizer_spec.remove_extra_whitespaces
    ) = False
    spec = proto.normalizer_spec
    prefix_to_strip = (
        SPACE_MARKER if spec.add_dummy_prefix or spec.remove_extra_whitespaces else ""
    )
    texts = [piece.piece for piece in proto.pieces]
    return PieceModel(
        proto=model_bytes,
        bare_proto=bare_proto.SerializeToString(),
        tokenizer_json=build_tokenizer(proto).to_str(),
        surfaces=tuple(_surface_bytes(proto, piece, "") for piece in proto.pieces),
        openings=tuple(
            _surface_bytes(proto, piece, prefix_to_strip) for piece in proto.pieces
        ),
        unknown_id=proto.trainer_spec.unk_id,
        cuts_at_spaces=SPACE_MARKER in texts
        and not any(SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in texts),
        trims_spaces=spec.remove_extra_whitespaces,
    )


def build_tokenizer(proto: ModelProto) -> Tokenizer:
    """Build a tokenizer with the model's normaliser, space marker, scores and byte fallback."""
    trainer_spec = proto.trainer_spec
    normalizer_spec = proto.normalizer_spec
    if (
        trainer_spec.treat_whitespace_as_suffix
        or not normalizer_spec.escape_whitespaces
    ):
        raise ValueError("only models that mark the start of a word are supported")
    if proto.denormalizer_spec.precompiled_charsmap:
        raise ValueError("models with rules for denormalising are not supported")
    tokenizer = Tokenizer(_build_subword_model(proto))
    steps = []
    if normalizer_spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(normalizer_spec.precompiled_charsmap))
    if normalizer_spec.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
        steps.append(normalizers.Replace(Regex(r"\A | \z"), ""))
    if normalizer_spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    user_symbols = [
        piece.piece for piece in proto.pieces if piece.type == _PIECE.USER_DEFINED
    ]
    if user_symbols:
        # The library also normalises user-defined symbols, and the dummy prefix would prevent them
        # from matching inside words.
        symbol_pattern = "|".join(map(re.escape, user_symbols))
        steps.append(normalizers.Replace(Regex(rf"\A (?=(?:{symbol_pattern})\z)"), ""))
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        SPACE_MARKER, prepend_scheme="never", split=False
    )
    decoder_steps = [
        decoders.Replace(SPACE_MARKER, " "),
        decoders.ByteFallback(),
        decoders.Fuse(),
    ]
    tokenizer.decoder = decoders.Sequence(
        [*decoder_steps, decoders.Strip(" ", normalizer_spec.add_dummy_prefix)]
    )
    tokenizer.add_tokens(user_symbols)
    return tokenizer


def encode(text: Column | str, model: PieceModel, threads: int = 2) -> Column:
    """Tokenize a text into ``token_ids`` and ``n_tokens``, without BOS or EOS tokens.

    ``parity`` is true if both libraries agree. When they differ, e.g. on tied scores, the
    SentencePiece ids are used. ``round_trip`` is true if the ids decode to exactly the input text,
    which fails if it contains the space marker or is changed by the normaliser. A null text is
    treated as empty and has no tokens. ``threads`` is the thread count per Python worker, and only
    takes effect in workers that haven't encoded anything yet.
    """
    return batched_udf(lambda: _Encoder(model, threads), _ENCODED_SCHEMA)(
        sanitize_text(text)
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    Null and out-of-vocabulary ids decode to the model's unknown piece, and each invalid UTF-8 byte
    is replaced with U+FFFD.
    """
    ids = F.coalesce(token_ids, F.array()).cast("array<long>")
    return batched_udf(lambda: _Decoder(model), "string")(ids)


def encode_documents(docs: DataFrame, model: PieceModel, threads: int = 2) -> DataFrame:
    """Return each row's ``doc_id`` with the fields produced by ``encode``.

    Texts are not truncated, duplicate rows are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    encoded_df = docs.select("doc_id", encode("text", model, threads).alias("encoded"))
    return encoded_df.select("doc_id", "encoded.*")


def _build_subword_model(proto: ModelProto) -> models.Model:
    trainer_spec = proto.trainer_spec
    if trainer_spec.model_type == TrainerSpec.UNIGRAM:
        scores = [(piece.piece, piece.score) for piece in proto.pieces]
        return models.Unigram(scores, trainer_spec.unk_id, trainer_spec.byte_fallback)
    if trainer_spec.model_type != TrainerSpec.BPE:
        raise ValueError("only unigram and BPE models are supported")
    scores = {
        piece.piece: piece.score
        for piece in proto.pieces
        if piece.type == _PIECE.NORMAL
    }
    candidate_pairs = (
        (piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece))
    )
    merges = [
        (left, right)
        for left, right in candidate_pairs
        if left in scores and right in scores
    ]
    # SentencePiece breaks score ties by merging leftmost first, so prefer the longer left piece.
    merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
    return models.BPE(
        {piece.piece: token_id for token_id, piece in enumerate(proto.pieces)},
        merges,
        unk_token=proto.pieces[trainer_spec.unk_id].piece,
        fuse_unk=True,
        byte_fallback=trainer_spec.byte_fallback,
    )


def _surface_bytes(proto: ModelProto, piece: _PIECE, prefix_to_strip: str) -> bytes:
    if piece.type == _PIECE.BYTE:
        return bytes.fromhex(piece.piece.removeprefix("<0x").removesuffix(">"))
    if piece.type == _PIECE.CONTROL:
        return b""
    if piece.type == _PIECE.UNKNOWN:
        return proto.trainer_spec.unk_surface.encode()
    return piece.piece.removeprefix(prefix_to_strip).replace(SPACE_MARKER, " ").encode()


class _Encoder:
    def __init__(self, model: PieceModel, threads: int):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        self._tokenizer = Tokenizer.from_str(model.tokenizer_json)
        # Detach the normaliser: it runs on the full text, before individual words are encoded.
        self._normalizer, self._tokenizer.normalizer = self._tokenizer.normalizer, None
        self._original = SentencePieceProcessor(model_proto=model.proto)
        self._bare = SentencePieceProcessor(model_proto=model.bare_proto)
        self._cuts_at_spaces = model.cuts_at_spaces
        pieces = self._bare.id_to_piece(list(range(len(model.surfaces))))
        self._leads = np.array(
            [model.cuts_at_spaces and piece[0] == SPACE_MARKER for piece in pieces]
        )
        self._trails = np.array([piece[-1] == SPACE_MARKER for piece in pieces])
        self._decode = _Decoder(model)
        self._encoded = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        expected_texts = [
            self._original.normalize(text).replace(SPACE_MARKER, " ")
            for text in strings
        ]
        actual_texts = (
            self._normalizer.normalize_str(text).replace(SPACE_MARKER, " ")
            for text in strings
        )
        normalizer_parity = np.array(
            [a == b for a, b in zip(actual_texts, expected_texts, strict=True)]
        )
        words = self._cut([text.encode() for text in expected_texts])
        ids, mismatches = self._encoded(words.vocabulary).flatten()
        token_ids = words.expand(ids)
        return to_struct_array(
            token_ids=token_ids,
            n_tokens=token_ids.value_lengths().cast(pa.int64()),
            parity=normalizer_parity & (words.total(mismatches) == 0),
            round_trip=pc.equal(self._decode(token_ids), texts),
        )

    def _cut(self, texts: list[bytes]) -> EncodedWords:
        """Split texts into words with their leading spaces, unless pieces can span words."""
        content = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._cuts_at_spaces:
            is_space = np.frombuffer(content, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, content))
        )
        return dictionary_encode_words(
            words, np.searchsorted(word_offsets, text_offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.to_pylist()
        spans = self._runs(words)
        runs = ["".join(strings[start:end]) for start, end in spans]
        ids = self._rebuilt(runs)
        mismatches = np.zeros(len(words), np.int8)
        for run_index, expected_ids in enumerate(
            self._bare.encode(runs, num_threads=1)
        ):
            if ids[run_index] != expected_ids:
                ids[run_index], span = expected_ids, slice(*spans[run_index])
                per_word_ids = zip(
                    self._rebuilt(strings[span]),
                    self._by_word([expected_ids]).to_pylist(),
                )
                mismatches[span] = [
                    actual != expected for actual, expected in per_word_ids
                ]
        return to_struct_array(ids=self._by_word(ids), differs=mismatches)

    def _rebuilt(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _runs(self, words: pa.Array) -> list[tuple[int, int]]:
        """Return index ranges of words that can be concatenated and split back by ``_cut``."""
        extends_run = np.asarray(pc.starts_with(words, " ")) & (
            np.arange(len(words)) % WORDS_PER_RUN > 0
        )
        extends_run[1:] &= (
            self._cuts_at_spaces & ~np.asarray(pc.ends_with(words, " "))[:-1]
        )
        return list(pairwise([*np.flatnonzero(~extends_run).tolist(), len(words)]))

    def _by_word(self, runs: list[list[int]]) -> pa.ListArray:
        id_lists = pa.array(runs, pa.list_(pa.int32()))
        ids = id_lists.values.to_numpy()
        is_boundary = np.zeros(len(id_lists.values) + 1, bool)
        is_boundary[1:-1] = self._leads[ids[1:]] & ~self._trails[ids[:-1]]
        is_boundary[id_lists.offsets] = True
        return to_list_array(np.flatnonzero(is_boundary), ids)


class _Decoder:
    """Decodes token ids with a vectorised lookup, many times faster than token-by-token decoding."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._table = pa.array([*model.surfaces, *model.openings, b"\xff"], pa.binary())
        initial_surfaces = model.openings if model.trims_spaces else model.surfaces
        self._opens = np.array([bool(surface) for surface in initial_surfaces])
        self._is_control = np.array([not surface for surface in model.surfaces])
        self._continues = np.array(
            [b"\x80" <= surface < b"\xc0" for surface in model.surfaces]
        )

    def __call__(self, token_ids: pa.ListArray) -> pa.Array:
        vocab_size = len(self._model.surfaces)
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._model.unknown_id)
        lengths = token_ids.value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        nonempty_cumsum = lengths_to_offsets(self._opens[ids])
        after_control = np.flatnonzero(self._is_control[ids[:-1]]) + 1
        invalid_continuations = after_control[self._continues[ids[after_control]]]
        ids[
            nonempty_cumsum[:-1] == np.repeat(nonempty_cumsum[offsets[:-1]], lengths)
        ] += vocab_size
        # A UTF-8 sequence cannot span a control piece, so a continuation byte after one is invalid.
        ids[invalid_continuations] = len(self._table) - 1
        text_bytes = pc.binary_join(to_list_array(offsets, self._table.take(ids)), b"")
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                content.decode(errors="surrogateescape")
                for content in text_bytes.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in texts])
