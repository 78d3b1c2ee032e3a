"""Detect benchmark passages in training texts, even when some words have been substituted.

Both sides are hashed with spaced seeds: masks that ignore some word positions (Ma, Tromp and Li,
2002). A Bloom filter of the benchmark seeds discards nearly all training seeds map-side. The
remaining seeds are joined to the benchmark seeds, and the words around each hit are compared.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.llm.arrays import let
from laketrail.llm.batches import (
    batched_udf,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from laketrail.llm.documents import (
    identity,
    select_keyed_texts,
    sanitize_text,
    drop_by_keys,
)
from laketrail.llm.words import EncodedWords, tokenize_normalized, hash_words
from laketrail.relational.joins import join_lookup
from laketrail.relational.projection import compute_once
from laketrail.sources.scratch import materialize, materialize_with_metrics

# Texts are split into blocks of this many seed positions to keep the row size bounded.
BLOCK_WORDS = 64

# The Bloom filter has 2**18 to 2**23 64-bit cells (2 to 64 MiB), four per seed up to the size cap.
# A saturated filter passes more false positives to the join, which costs time but not accuracy.
FILTER_BITS = range(18, 24)
CELLS_PER_SEED = 4
BITS_PER_SEED = 6

_BLOCKS_SCHEMA = """array<struct<
    offset: int, n_words: int, words: array<string>, seeds: array<struct<seed: long, position: int>>
>>"""


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match settings: texts overlap when ``min_equal`` of ``window`` aligned words match.

    A shorter benchmark item must match the same fraction of its words, rounded up. By default, an
    item of up to five words must appear verbatim, and counts no matter how common its words are.
    In ``masks``, a 0 marks a position that the seed ignores. The masks must be lossless: for any
    placement of mismatches in a window, at least one mask avoids them all. Items too short for
    these masks use shorter lossless masks.
    """

    window: int = 16
    min_equal: int = 13
    masks: tuple[str, ...] = (
        "11111111",
        "11011000111",
        "11100011011",
        "11100001000111",
    )

    def __post_init__(self):
        if not all(mask.startswith("1") and mask.endswith("1") for mask in self.masks):
            raise ValueError("a mask begins and ends with a 1")
        if (positions := self._missed(self.window)) is not None:
            raise ValueError(f"the masks miss a window that differs at {positions}")

    def needed(self, length: int) -> int:
        """Return how many words must match in a window of ``length`` (at most ``window``)."""
        return -(-length * self.min_equal // self.window)

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return lossless masks for a window of ``length`` (at most ``window``)."""
        if self._missed(length) is None:
            return self.masks
        n_mismatches = length - self.needed(length)
        # Pigeonhole principle: of n_mismatches + 2 equal-length segments, two have no mismatch.
        seg_len = length // (n_mismatches + 2)
        if not n_mismatches or not seg_len:
            return ("1" * self.needed(length),)
        return tuple(
            "1" * seg_len + "0" * (gap * seg_len) + "1" * seg_len
            for gap in range(n_mismatches + 1)
        )

    def _missed(self, length: int) -> tuple[int, ...] | None:
        """Return mismatch positions that no mask avoids in a window of ``length``, or None."""
        shifted_masks = [
            int(mask[::-1], 2) << shift
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        for positions in combinations(range(length), length - self.needed(length)):
            mismatch_bits = sum(1 << position for position in positions)
            if all(mask & mismatch_bits for mask in shifted_masks):
                return positions
        return None


DEFAULT_TOLERANCE = MatchTolerance()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return one row per alignment in which a document overlaps a benchmark item.

    ``benchmark`` has the columns ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``,
    the zero-based ``first_word`` and ``last_word`` in the document, the ``item_word`` aligned with
    ``first_word``, and the number of matching words, ``n_equal``. Words are case-insensitive runs
    of letters and digits. Null and empty texts never match, null ids are preserved, duplicate rows
    count once, and other columns are ignored.
    """
    overlaps = _compute_overlaps(docs, benchmark, tolerance)
    id_columns = [F.col("doc.id").alias("doc_id"), F.col("item.id").alias("item_id")]
    return overlaps.select(
        *id_columns, "first_word", "last_word", "item_word", "n_equal"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``n_overlaps`` for each input row.

    The remaining columns are those of ``find_overlaps`` for the longest overlap (the earliest on
    ties), or null if there is none. An empty benchmark flags nothing, and empty input returns an
    empty result.
    """
    ranked_overlap = F.struct(
        (-F.col("n_equal")).alias("rank"),
        "first_word",
        "last_word",
        F.col("item.id").alias("item_id"),
        "item_word",
        "n_equal",
    )
    overlap_stats = (
        _compute_overlaps(docs, benchmark, tolerance)
        .groupBy("doc")
        .agg(F.count("*").alias("n_overlaps"), F.min(ranked_overlap).alias("longest"))
    )
    flagged = select_keyed_texts(docs).join(materialize(overlap_stats), "doc", "left")
    return flagged.select(
        F.col("doc.id").alias("doc_id"),
        F.col("n_overlaps").isNotNull().alias("contaminated"),
        F.coalesce("n_overlaps", F.lit(0)).alias("n_overlaps"),
        "longest.*",
    ).drop("rank")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Drop the rows in which ``find_overlaps`` finds an overlap, preserving all columns."""
    contaminated_keys = (
        _compute_overlaps(docs, benchmark, tolerance).select("doc").distinct()
    )
    return drop_by_keys(docs, materialize(contaminated_keys))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    item_key = identity(benchmark["item_id"], benchmark["text"])
    items = benchmark.select(item_key.alias("item"), "text").distinct()
    item_blocks, metrics = materialize_with_metrics(
        items.select("item", F.inline(_blocks_column(tolerance, None))),
        n_seeds=F.sum(F.size("seeds")),
    )
    bloom_filter = _seed_filter(item_blocks, metrics["n_seeds"] or 0)
    lengths = (
        item_blocks.select(F.least("n_words", F.lit(tolerance.window)))
        .distinct()
        .collect()
    )
    candidate_blocks = _blocks_column(
        tolerance, bloom_filter, [length for (length,) in lengths]
    )
    doc_blocks = materialize(
        select_keyed_texts(docs).select("doc", F.inline(candidate_blocks))
    )
    item_blocks = item_blocks.toDF(
        "item", "item_offset", "item_length", "item_words", "seeds"
    )

    item_seeds = item_blocks.select(
        "item", "item_offset", F.inline("seeds").alias("seed", "in_item")
    )
    hits = join_lookup(
        doc_blocks.select("doc", "offset", F.inline("seeds")), item_seeds, ["seed"]
    )
    shift = (F.col("in_item") - F.col("position")).alias("shift")
    alignments = hits.select("doc", "offset", "item", "item_offset", shift).distinct()

    aligned = join_lookup(
        alignments.join(doc_blocks.select("doc", "offset", "words"), ["doc", "offset"]),
        item_blocks.drop("seeds"),
        ["item", "item_offset"],
    )
    verified = compute_once(aligned, equal=_verified_word_positions(tolerance)).filter(
        F.size("equal") > 0
    )
    # The number of words collected per alignment is bounded by the item's length.
    diagonal = (F.col("item_offset") + F.col("shift") - F.col("offset")).alias(
        "diagonal"
    )
    merged = verified.groupBy("doc", "item", diagonal).agg(
        F.array_distinct(F.flatten(F.collect_set("equal"))).alias("equal")
    )
    return merged.select(
        "doc",
        "item",
        F.array_min("equal").alias("first_word"),
        F.array_max("equal").alias("last_word"),
        (F.array_min("equal") + F.col("diagonal")).alias("item_word"),
        F.size("equal").alias("n_equal"),
    )


def _verified_word_positions(tolerance: MatchTolerance) -> Column:
    """Return the document positions of matching words in windows that meet the match threshold."""
    thresholds = F.lit(
        [tolerance.needed(length) for length in range(tolerance.window + 1)]
    )
    words = F.col("words")
    min_matches = thresholds[F.least("item_length", F.lit(tolerance.window))]
    matches = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda i: words[i] == F.get("item_words", i + F.col("shift")),
    )

    def filter_by_threshold(positions: Column) -> Column:
        def get_window_matches(pos: Column, i: Column) -> Column:
            within_window = (
                F.get(positions, i + min_matches - 1) - pos < tolerance.window
            )
            return F.slice(
                positions, i + 1, F.when(within_window, min_matches).otherwise(0)
            )

        return F.array_distinct(F.flatten(F.transform(positions, get_window_matches)))

    return F.transform(
        let(matches, filter_by_threshold), lambda pos: pos + F.col("offset")
    )


def _seed_filter(item_blocks: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's high bits select a cell, its low bits the bits to set."""
    target_bits = (n_seeds * CELLS_PER_SEED).bit_length()
    index_bits = min(max(target_bits, FILTER_BITS[0]), FILTER_BITS[-1])
    bit_offsets = [
        F.shiftrightunsigned("seed", 6 * i).bitwiseAND(63) for i in range(BITS_PER_SEED)
    ]
    flags = [
        F.call_function("shiftleft", F.lit(1).cast("long"), p.cast("int"))
        for p in bit_offsets
    ]
    nonzero_cells = (
        item_blocks.select(F.inline("seeds"))
        .groupBy(
            F.shiftrightunsigned("seed", 64 - index_bits).cast("int").alias("cell")
        )
        .agg(F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), flags)).alias("flags"))
        .toArrow()
    )
    cells = np.zeros(2**index_bits, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["flags"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    flags = cells[(seeds >> np.uint64(65 - len(cells).bit_length())).view(np.int64)]
    candidates = np.flatnonzero(flags)
    for i in range(BITS_PER_SEED):
        bit_offset = (seeds[candidates] >> np.uint64(6 * i)) & np.uint64(63)
        candidates = candidates[(flags[candidates] >> bit_offset) & np.uint64(1) == 1]
    return candidates


def _blocks_column(
    tolerance: MatchTolerance, cells: np.ndarray | None, lengths: Collection[int] = ()
) -> Column:
    """Split ``text`` into blocks with the seeds that pass the Bloom filter, if one is given.

    Without a filter, the text is treated as a benchmark item: it is seeded for its own length and
    all seeds are kept. With a filter, it is seeded for all the benchmark's window ``lengths``.
    """
    build_blocks = partial(
        _build_seeded_blocks, tolerance=tolerance, cells=cells, lengths=lengths
    )
    return batched_udf(lambda: build_blocks, _BLOCKS_SCHEMA)(sanitize_text("text"))


@cache
def _lengths_by_mask(
    tolerance: MatchTolerance, lengths: frozenset[int]
) -> dict[str, list[int]]:
    """Map each mask to the window lengths that use it, covering ``lengths`` and the full window."""
    by_mask = {}
    for length in sorted((lengths | {tolerance.window}) - {0}):
        for mask in tolerance.masks_for(length):
            by_mask.setdefault(mask, []).append(length)
    return dict(sorted(by_mask.items()))


def _compute_seeds(
    words: EncodedWords,
    tolerance: MatchTolerance,
    cells: np.ndarray | None,
    lengths: Collection[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds that don't cross a text boundary and their sorted positions in the batch."""
    window_lengths = np.minimum(words.counts(), tolerance.window)
    lengths = frozenset(window_lengths.tolist() if cells is None else lengths)
    hashes = hash_words(words.vocabulary)[words.codes]
    text_ends = np.repeat(words.offsets[1:], words.counts())
    odd_multiplier = np.uint64(0x9E3779B97F4A7C15)
    all_seeds, all_positions = [], []
    for mask, target_lengths in _lengths_by_mask(tolerance, lengths).items():
        seeds = np.full(max(len(hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64)
        for offset in (i for i, bit in enumerate(mask) if bit == "1"):
            seeds *= odd_multiplier
            seeds += hashes[offset : offset + len(seeds)]
        if cells is None:
            positions = np.flatnonzero(
                np.repeat(np.isin(window_lengths, target_lengths), words.counts())
            )
        else:
            positions = _probe_bloom_filter(seeds, cells)
        positions = positions[positions + len(mask) <= text_ends[positions]]
        all_seeds.append(seeds[positions])
        all_positions.append(positions)
    positions = np.concatenate(all_positions)
    order = np.argsort(positions, kind="stable")
    return np.concatenate(all_seeds)[order].view(np.int64), positions[order]


def _build_seeded_blocks(
    texts: pa.Array,
    tolerance: MatchTolerance,
    cells: np.ndarray | None,
    lengths: Collection[int] = (),
) -> pa.Array:
    words = tokenize_normalized(texts)
    seeds, positions = _compute_seeds(words, tolerance, cells, lengths)
    rows = np.searchsorted(words.offsets, positions, side="right") - 1
    block_starts = positions - (positions - words.offsets[rows]) % BLOCK_WORDS
    _, first_idx, n_seeds = np.unique(
        block_starts, return_index=True, return_counts=True
    )

    # Each block includes the words of every window that contains one of its seeds.
    rows = rows[first_idx]
    starts = np.maximum(
        positions[first_idx] - tolerance.window + 1, words.offsets[rows]
    )
    ends = np.minimum(
        positions[first_idx + n_seeds - 1] + tolerance.window, words.offsets[rows + 1]
    )
    block_offsets = lengths_to_offsets(ends - starts)
    word_idx = np.arange(block_offsets[-1]) + np.repeat(
        starts - block_offsets[:-1], ends - starts
    )
    local_positions = (positions - np.repeat(starts, n_seeds)).astype(np.int32)
    blocks = to_struct_array(
        offset=(starts - words.offsets[rows]).astype(np.int32),
        n_words=words.counts()[rows].astype(np.int32),
        words=to_list_array(
            block_offsets, words.vocabulary.take(words.codes[word_idx])
        ),
        seeds=to_list_array(
            lengths_to_offsets(n_seeds),
            to_struct_array(seed=seeds, position=local_positions),
        ),
    )
    return to_list_array(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))), blocks
    )
