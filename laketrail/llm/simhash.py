"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Fingerprints are deduplicated before the search. Each distinct fingerprint is indexed by segment,
probes a small Hamming ball around each segment, and verifies candidates against the full Hamming
distance (Norouzi, Punjani and Fleet, 2012). Connected components of the matches form the groups.
"""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.graph.components import connected_components
from laketrail.llm.batches import batched_udf, to_list_array, lengths_to_offsets
from laketrail.llm.documents import (
    select_keyed_rows,
    select_keyed_texts,
    sanitize_text,
    drop_by_keys,
)
from laketrail.llm.words import split_on_whitespace
from laketrail.relational.joins import join_lookup
from laketrail.relational.windows import with_group_totals
from laketrail.sources.scratch import materialize, materialize_and_count

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# Two segments give 2**32 buckets each, which stay sparse up to about 10**10 fingerprints.
NUM_SEGMENTS = 2

# Maximum number of candidates per probe. Oversized buckets are linked via midpoints instead.
BUCKET_ROWS = 64


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, counting duplicates. Text shorter than a shingle is treated
    as a single shingle. Null text and text with no words get fingerprint 0.
    """
    fingerprint_udf = batched_udf(
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    return fingerprint_udf(sanitize_text(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. ``component_id`` is the
    minimum id in the connected component, and is null only if all its ids are null. Texts with no
    words are duplicates of each other. Duplicate rows are preserved, extra columns are ignored,
    and empty input produces empty output.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        F.col("doc.id").alias("doc_id"),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicate_groups`` group.

    The row with the minimum id is kept. Ties are broken by text hash, then arbitrarily.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(
        "doc", (F.col("doc") == F.col("keeper")).alias("stays")
    ).count()
    duplicate_keys, n_repeated_keys = materialize_and_count(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count"),
        F.col("stays"),
    )
    unique_docs = drop_by_keys(docs, duplicate_keys)
    if n_repeated_keys == 0:
        return unique_docs
    repeated_rows = join_lookup(
        select_keyed_rows(docs), duplicate_keys.filter("stays"), ["doc"], "left_semi"
    )
    return unique_docs.union(
        repeated_rows.groupBy("doc").agg(F.first("row").alias("row")).select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    n_segments: int = NUM_SEGMENTS,
    max_bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Build ``src``, ``dst`` edges between distinct ``fingerprint`` values, scanning them repeatedly.

    Every edge spans at most ``max_distance`` bits, and any two values within that distance are
    connected directly or transitively. The other parameters affect cost, but not the components.
    """
    if not 2 <= n_segments <= FINGERPRINT_BITS:
        raise ValueError(
            f"a fingerprint has 2 to {FINGERPRINT_BITS} segments, not {n_segments}"
        )
    index, probes = _build_index_and_probes(fingerprints, max_distance, n_segments)
    bucket_sizes = index.groupBy("bucket").count()
    hot_buckets, n_hot_buckets = materialize_and_count(
        bucket_sizes.filter(F.col("count") > max_bucket_rows)
    )
    if n_hot_buckets == 0:
        return _find_verified_pairs(probes, index, max_distance)
    small_bucket_index = join_lookup(index, hot_buckets, ["bucket"], "left_anti")
    # Every fingerprint probes its own buckets, so this includes all members of the hot buckets.
    hot_fingerprints = (
        join_lookup(probes, hot_buckets, ["bucket"], "left_semi")
        .select("src")
        .distinct()
    )
    midpoint_edges = _link_via_midpoints(materialize(hot_fingerprints), max_distance)
    return _find_verified_pairs(probes, small_bucket_index, max_distance).union(
        midpoint_edges
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``doc`` key, its ``fingerprint``, and its group's minimum key as ``keeper``."""
    fingerprint_col = simhash_fingerprint("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        select_keyed_texts(docs).select("doc", fingerprint_col)
    )
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    edges = materialize(link_fingerprints(distinct.select("fingerprint"), max_distance))
    components = materialize(
        connected_components(edges)
        .toDF("fingerprint", "component")
        .join(distinct, "fingerprint")
    )
    min_keys = with_group_totals(components, ["component"], least=F.min("first"))
    representatives = distinct.join(
        min_keys.select("fingerprint", "least"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("least", "first").alias("keeper"))
    return join_lookup(doc_fingerprints, representatives, ["fingerprint"])


def _build_index_and_probes(
    fingerprints: DataFrame, max_distance: int, n_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Build the index (a ``bucket`` per segment of each ``dst``) and the probes for each ``src``.

    If the first ``remainder + 1`` segments each differ in more than ``radius`` bits and the rest in
    at least ``radius``, the total exceeds ``max_distance``. Each pair of buckets is probed in one
    direction only, from the higher bucket to the lower.
    """
    radius, remainder = divmod(max_distance, n_segments)
    bounds = pairwise(
        FINGERPRINT_BITS * segment // n_segments for segment in range(n_segments + 1)
    )
    entries = []
    for segment, (low, high) in enumerate(bounds):
        flip_masks = _hamming_ball(
            high - low, radius if segment <= remainder else radius - 1
        )
        segment_bits = F.shiftrightunsigned("fingerprint", low).bitwiseAND(
            2 ** (high - low) - 1
        )
        home_bucket = segment_bits.bitwiseOR(segment << FINGERPRINT_BITS // 2)
        if flip_masks:
            entries.append(
                F.struct(
                    home_bucket.alias("home"),
                    _long_array_literal(flip_masks).alias("flips"),
                )
            )
    indexed = fingerprints.select("fingerprint", F.inline(F.array(*entries)))
    probes = (
        indexed.select(
            F.col("fingerprint").alias("src"), "home", F.explode("flips").alias("flip")
        )
        .withColumn("bucket", F.col("home").bitwiseXOR(F.col("flip")))
        .filter(F.col("bucket") <= F.col("home"))
        .select("bucket", "src", (F.col("flip") == 0).alias("at_home"))
    )
    return indexed.select("home", "fingerprint").toDF("bucket", "dst"), probes


def _find_verified_pairs(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    distance = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    is_canonical_pair = ~F.col("at_home") | (F.col("dst") < F.col("src"))
    candidates = probes.join(index, "bucket")
    return candidates.filter(is_canonical_pair & (distance <= max_distance)).select(
        "src", "dst"
    )


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link densely clustered ``src`` values exactly, using a fixed number of rows per value.

    Two values match if and only if some point lies within half of ``max_distance`` of both. Linking
    the values around each point to their minimum thus gives the same components as all pairs would.
    """
    flip_masks = _long_array_literal(
        _hamming_ball(FINGERPRINT_BITS, max_distance - max_distance // 2)
    )
    midpoints = fingerprints.select("src", F.explode(flip_masks).alias("flip")).select(
        "src", F.col("src").bitwiseXOR(F.col("flip")).alias("point"), "flip"
    )
    anchor_candidates = midpoints.filter(F.bit_count("flip") <= max_distance // 2)
    anchors = anchor_candidates.groupBy("point").agg(F.min("src").alias("dst"))
    edges = (
        midpoints.drop("flip")
        .join(anchors, "point")
        .filter(F.col("src") != F.col("dst"))
    )
    return edges.select("src", "dst")


def _hamming_ball(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bit_combinations = (
        bits
        for n_bits in range(radius + 1)
        for bits in combinations(range(width), n_bits)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _long_array_literal(unsigned_values: list[int]) -> Column:
    return F.lit(np.array(unsigned_values, np.uint64).view(np.int64))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = split_on_whitespace(pc.ascii_lower(texts))
    joined = (
        pc.binary_join(to_list_array([0, len(words)], words), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    row_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingle_starts = (
        np.arange(len(row_indices))
        + (offsets - lengths_to_offsets(n_shingles))[row_indices]
    )
    shingle_ends = np.minimum(shingle_starts + shingle_words, offsets[row_indices + 1])
    spans = zip(
        word_starts[shingle_starts].tolist(),
        (word_starts[shingle_ends] - 1).tolist(),
        strict=True,
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(joined[start:stop], SEED) for start, stop in spans], "<u8"
    )

    # Deriving bit counts from per-byte histograms takes 8 passes instead of 64.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    majority_bits = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        counts = np.bincount(
            row_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority_bits[:, byte_index] = np.packbits(
            2 * (counts @ bit_table) > n_shingles[:, None]
        )
    return pa.array(majority_bits.view("<i8").ravel())
