"""Tokenize and dictionary-encode a batch of texts so each distinct word is processed once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from laketrail.llm.batches import to_list_array, lengths_to_offsets

NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Scripts written without spaces, where each character is treated as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum values over each text's words, given one integer per vocabulary entry."""
        return np.diff(
            lengths_to_offsets(np.asarray(vocab_values)[self.codes])[self.offsets]
        )

    def expand(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate lists over each text's words, given one list per vocabulary entry."""
        word_lists = vocab_lists.take(self.codes)
        return to_list_array(
            word_lists.offsets.to_numpy()[self.offsets], word_lists.values
        )


def dictionary_encode_words(words: pa.Array, offsets: np.ndarray) -> EncodedWords:
    """Encode words as indices into a vocabulary of distinct words."""
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened tokens with per-text offsets."""
    return _drop_empty_tokens(pc.ascii_split_whitespace(texts))


def tokenize_normalized(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase, NFKD-normalized alphanumeric tokens."""
    raw_tokens = dictionary_encode_words(*split_on_whitespace(texts))
    normalized = pc.utf8_lower(pc.utf8_normalize(raw_tokens.vocabulary, "NFKD"))
    segmented = pc.replace_substring_regex(normalized, UNSPACED_SCRIPT_PATTERN, r" \0 ")
    subtokens = dictionary_encode_words(
        *_drop_empty_tokens(pc.split_pattern_regex(segmented, NON_ALPHANUMERIC_PATTERN))
    )
    codes = raw_tokens.expand(to_list_array(subtokens.offsets, subtokens.codes))
    return EncodedWords(
        subtokens.vocabulary, codes.values.to_numpy(), codes.offsets.to_numpy()
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit xxHash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(words))


def _drop_empty_tokens(tokens: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(non_empty),
        lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )
