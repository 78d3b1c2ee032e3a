"""Public tokenizer vocabularies, read on the driver and shipped to tasks."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor

PIECE_MODEL = "piece_bpe_32k.model"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Capped because every task gets a copy of the vocabulary. The largest public ones are a few MiB.
MAX_FILE_BYTES = 32 * 2**20

# Pre-tokenization pattern expected by byte-level BPE rank files.
RANKS_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex engine has a limited stack, so longer words are encoded in chunks of this length.
RANKS_PART_CHARS = 4096

WordEncoder = Callable[[list[str]], list[list[int]]]


def resolve_tokenizer_path(filename: str, folder: str | Path | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the place of {filename}, or name its folder in TOKENIZER_DIR"
        )
    return Path(folder, filename)


def read_vocabulary(path: str | Path) -> bytes:
    """Read a vocabulary file, rejecting it if it is too large to ship to every task."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece ``.model`` file or a ``.tiktoken`` file of byte-level BPE ranks."""

    name: str
    content: bytes

    def open(self) -> tuple[WordEncoder, np.ndarray]:
        """Return a word encoder and a byte-token mask. Words are encoded with a leading space."""
        return (
            self._open_ranks()
            if self.name.endswith(".tiktoken")
            else self._open_pieces()
        )

    def _open_pieces(self) -> tuple[WordEncoder, np.ndarray]:
        model = SentencePieceProcessor(model_proto=self.content)
        is_byte = np.array(
            [model.is_byte(piece_id) for piece_id in range(model.get_piece_size())]
        )
        return lambda words: model.encode(words, num_threads=1), is_byte

    def _open_ranks(self) -> tuple[WordEncoder, np.ndarray]:
        lines = map(bytes.split, self.content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encode = tiktoken.Encoding(
            self.name, pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        is_byte = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            is_byte[rank] = "�" in token.decode(errors="replace") or token < b" "

        def encode_word(word: str) -> list[int]:
            if len(word) <= RANKS_PART_CHARS:
                return encode(word)
            chunk_starts = range(0, len(word), RANKS_PART_CHARS)
            return [
                token
                for i in chunk_starts
                for token in encode(word[i : i + RANKS_PART_CHARS])
            ]

        return lambda words: [encode_word(" " + word) for word in words], is_byte


def load_vocabularies(
    folder: str | Path | None = None,
    filenames: tuple[str, ...] = (PIECE_MODEL, MULTILINGUAL_RANKS),
) -> tuple[Vocabulary, ...]:
    """Load the given vocabulary files from a tokenizer directory."""
    return tuple(
        Vocabulary(name, read_vocabulary(resolve_tokenizer_path(name, folder)))
        for name in filenames
    )
