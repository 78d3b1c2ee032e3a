"""Deduplicate line spans across a corpus using content-defined chunking and sliding windows.

A rolling hash is computed over each text's line hashes, and its local minima become chunk
boundaries. A boundary depends on the few surrounding lines, so only the interior of a long shared
block is chunked identically in every occurrence. Windows that slide line by line cover its edges,
as well as short blocks. Only hashes are shuffled to find candidate duplicates; these are then
compared byte for byte, and all but the first occurrence are removed. Texts without candidates are
filtered out of that shuffle. All logic is SQL expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.llm.arrays import let, prefix_scan
from laketrail.llm.documents import select_keyed_rows, select_keyed_texts
from laketrail.llm.sieve import split_by_bloom_filter
from laketrail.relational.joins import join_lookup
from laketrail.relational.projection import compute_once
from laketrail.sources.scratch import materialize


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    The rolling hash covers ``window`` lines. Chunks have at least ``min_lines`` lines and
    ``2 * min_lines - 1`` on average. A span with fewer than ``min_lines`` lines, or fewer than
    ``min_bytes`` in its non-blank lines (e.g. closing brackets), is not a duplicate on its own.
    """

    window: int = 2
    min_lines: int = 2
    min_bytes: int = 32

    def __post_init__(self):
        if not 1 <= self.window < 64 or self.min_lines < 2:
            raise ValueError("a window has 1 to 63 lines, and a chunk at least 2")


DEFAULT_CHUNKING = ChunkingConfig()


def split_into_chunks(
    text: Column, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> Column:
    """Return a text's removable chunks: zero-based ``first_line``, ``n_lines`` and ``digest``."""
    return _removable_spans(text, chunking, with_windows=False)


def chunks_and_windows(
    text: Column, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> Column:
    """Return a text's distinct removable chunks and windows in ``split_into_chunks`` format."""
    return _removable_spans(text, chunking, with_windows=True)


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Remove duplicate line spans from each text and report what was removed.

    The result has each row's ``doc_id``, remaining ``text``, merged ``removed`` spans and
    ``n_removed_lines``.

    A span of whole lines that meets ``min_lines`` and ``min_bytes`` is removed if it also starts
    earlier in the same text or appears in a document with a lower id. Null ids sort last, and ties
    are broken by a hash of the text. Only blank lines at the span's edges may remain. Lines are
    delimited by ``\\n``. Null, empty and single-line texts are unchanged. Duplicate rows count as
    one document and are not deduplicated against each other. Other columns are ignored, and empty
    input returns an empty result.
    """
    annotated = _with_removed_spans(docs.select("doc_id", "text"), chunking)
    n_lines = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span["n_lines"]
    )
    return annotated.select(
        "row.doc_id",
        _remove_spans(F.col("row.text"), F.col("removed")).alias("text"),
        "removed",
        n_lines.alias("n_removed_lines"),
    )


def drop_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    length_column: str | None = None,
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_chunks``, preserving all input columns.

    Rows are dropped if the removal leaves only whitespace. For shortened rows, ``length_column`` is
    updated to the number of remaining characters.
    """
    annotated = _with_removed_spans(docs, chunking)
    deduplicated = compute_once(
        annotated, text=_remove_spans(F.col("row.text"), F.col("removed"))
    )
    is_unchanged = F.size("removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if length_column:
        length = F.when(is_unchanged, F.col("row")[length_column]).otherwise(
            F.length("text")
        )
        row = row.withField(length_column, length)
    filtered = deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.select(row.alias("row")).select("row.*")


def _with_removed_spans(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each input row as the struct ``row``, with its sorted duplicate spans as ``removed``."""
    candidates = _find_duplicate_candidates(docs, chunking)
    # Match the materialized key type so the joins need no cast and can share one shuffle.
    join_key = F.col("doc").cast(candidates.schema["doc"].dataType)
    candidate_rows, unmatched_rows = split_by_bloom_filter(
        select_keyed_rows(docs).withColumn("doc", join_key), candidates, "doc"
    )
    joined = candidate_rows.join(candidates, "doc", "left")
    # This blocks filter pushdown and column pruning, so both consumers reuse one text shuffle.
    annotated = compute_once(
        joined, row=F.col("row"), suspects=_spans_or_empty("suspects")
    )
    first_occurrences = _find_first_occurrences(
        annotated.filter(F.size("suspects") > 0)
    )
    codes = F.sort_array(F.array_except("suspects", _spans_or_empty("firsts")))
    removed = let(F.transform(codes, _decode_span), _merged)
    verified = annotated.join(first_occurrences, "doc", "left").select(
        "row", removed.alias("removed")
    )
    empty_spans = F.array().cast(verified.schema["removed"].dataType)
    return verified.union(unmatched_rows.select("row", empty_spans))


def _find_duplicate_candidates(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Collect encoded spans with a non-unique digest as ``suspects``, for each ``doc`` with any."""
    removable = chunks_and_windows(F.col("text"), chunking)
    all_spans = materialize(select_keyed_texts(docs).select("doc", F.inline(removable)))
    duplicate_digests = (
        all_spans.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    spans = F.collect_set(_encode_span(F.col("first_line"), F.col("n_lines"))).alias(
        "suspects"
    )
    candidates = join_lookup(all_spans, duplicate_digests, ["digest"], "left_semi")
    return materialize(candidates.groupBy("doc").agg(spans))


def _find_first_occurrences(candidates: DataFrame) -> DataFrame:
    """Collect the first occurrence of each candidate span's content as ``firsts``, per ``doc``."""

    def extract_contents(lines: Column) -> Column:
        def extract_span(code: Column) -> Column:
            content = F.array_join(_slice_lines(lines, _decode_span(code)), "\n").cast(
                "binary"
            )
            return F.struct(code.alias("span"), content.alias("content"))

        return F.transform("suspects", extract_span)

    contents = candidates.select(
        "doc", F.inline(let(_lines(F.col("row.text")), extract_contents))
    )
    first_occurrences = contents.groupBy("content").agg(
        F.min(F.struct("doc", "span")).alias("first")
    )
    return first_occurrences.groupBy("first.doc").agg(
        F.collect_list("first.span").alias("firsts")
    )


def _removable_spans(
    text: Column, chunking: ChunkingConfig, with_windows: bool
) -> Column:
    def build_spans(hashes: Column, cumulative_bytes: Column) -> Column:
        def is_removable(code: Column) -> Column:
            start = _decode_span(code)["first_line"]
            n_lines = _decode_span(code)["n_lines"]
            n_bytes = cumulative_bytes[start + n_lines] - cumulative_bytes[start]
            return (n_lines >= chunking.min_lines) & (n_bytes >= chunking.min_bytes)

        def encode_chunks(boundaries: Column) -> Column:
            def encode_chunk(start: Column, i: Column) -> Column:
                return _encode_span(
                    start, F.coalesce(F.get(boundaries, i + 1), F.size(hashes)) - start
                )

            return F.transform(boundaries, encode_chunk)

        def with_digest(code: Column) -> Column:
            span = _decode_span(code)
            return span.withField("digest", F.xxhash64(_slice_lines(hashes, span)))

        codes = let(_chunk_boundaries(hashes, chunking), encode_chunks)
        if with_windows:
            codes = F.array_union(
                codes, _window_spans(cumulative_bytes, is_removable, chunking)
            )
        return F.transform(F.filter(codes, is_removable), with_digest)

    def chunk_lines(lines: Column) -> Column:
        def count_bytes(line: Column) -> Column:
            return F.when(line.rlike(r"\S"), F.octet_length(line)).otherwise(0)

        cumulative_bytes = prefix_scan(
            F.concat(F.array(F.lit(0)), F.transform(lines, count_bytes))
        )
        return let(
            F.transform(lines, lambda line: F.xxhash64(line)),
            lambda hashes: let(
                cumulative_bytes, lambda prefix_sums: build_spans(hashes, prefix_sums)
            ),
        )

    return let(_lines(text), chunk_lines)


def _window_spans(
    cumulative_bytes: Column,
    is_removable: Callable[[Column], Column],
    chunking: ChunkingConfig,
) -> Column:
    """Return sliding windows as encoded spans, some of which may be null.

    Any removable span is covered by the windows it contains, except for blank lines at its edges.
    The windows are all spans of ``min_lines`` lines, plus the shortest removable spans from each
    non-blank line to a later one and to an earlier one. The latter are not anchored at blank lines,
    because a long run of blank lines would then have quadratic cost.
    """
    n_lines = F.size(cumulative_bytes) - 1
    line_numbers = F.sequence(F.lit(0), n_lines - 1)
    # A non-blank line has at least one byte, so this many of them always form a removable span.
    steps = F.sequence(F.lit(1), F.lit(max(chunking.min_bytes, chunking.min_lines)))

    def find_shortest(span_fn: Callable[[Column], Column]) -> Column:
        minimal_span = span_fn(F.lit(1))
        extended_span = F.get(F.filter(F.transform(steps, span_fn), is_removable), 0)
        return F.when(~is_removable(minimal_span), extended_span).otherwise(
            minimal_span
        )

    def expand_windows(non_blank: Column) -> Column:
        def encode_window(i: Column, j: Column) -> Column:
            return _encode_span(
                F.get(non_blank, i), F.get(non_blank, j) - F.get(non_blank, i) + 1
            )

        return F.concat(
            F.transform(
                non_blank,
                lambda _, i: find_shortest(lambda step: encode_window(i, i + step)),
            ),
            F.transform(
                non_blank,
                lambda _, i: find_shortest(lambda step: encode_window(i - step, i)),
            ),
        )

    starts = F.filter(line_numbers, lambda i: i + chunking.min_lines <= n_lines)
    return F.concat(
        F.transform(
            starts, lambda start: _encode_span(start, F.lit(chunking.min_lines))
        ),
        let(
            F.filter(
                line_numbers, lambda i: cumulative_bytes[i + 1] > cumulative_bytes[i]
            ),
            expand_windows,
        ),
    )


def _chunk_boundaries(hashes: Column, chunking: ChunkingConfig) -> Column:
    """Return the line numbers that start a chunk: 0 and the local minima of the rolling hash."""

    def compute_rolling_hash(value: Column, i: Column) -> Column:
        for lag in range(1, chunking.window):
            prev_hash = F.coalesce(F.get(hashes, i - lag), F.lit(0))
            rotated = F.shiftleft(prev_hash, lag).bitwiseOR(
                F.shiftrightunsigned(prev_hash, 64 - lag)
            )
            value = value.bitwiseXOR(rotated)
        return value

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            offsets = [
                step
                for step in range(1 - chunking.min_lines, chunking.min_lines)
                if step
            ]
            in_bounds = i.between(
                chunking.min_lines, F.size(rolling_hashes) - chunking.min_lines
            )
            below_neighbors = [
                rolling_hashes[i] < F.get(rolling_hashes, i + step) for step in offsets
            ]
            return (i == 0) | reduce(and_, below_neighbors, in_bounds)

        return F.filter(F.sequence(F.lit(0), F.size(rolling_hashes) - 1), is_boundary)

    return let(F.transform(hashes, compute_rolling_hash), find_boundaries)


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""

    def merge(max_ends: Column) -> Column:
        def merge_groups(group_starts: Column) -> Column:
            def merge_group(first_idx: Column, i: Column) -> Column:
                start = spans[first_idx]["first_line"]
                last_idx = F.coalesce(F.get(group_starts, i + 1), F.size(spans)) - 1
                return _span_struct(start, max_ends[last_idx] - start)

            return F.transform(group_starts, merge_group)

        def mark_group_start(span: Column, i: Column) -> Column:
            return F.when((i == 0) | (span["first_line"] > F.get(max_ends, i - 1)), i)

        return let(
            F.filter(F.transform(spans, mark_group_start), lambda i: i.isNotNull()),
            merge_groups,
        )

    span_ends = F.transform(spans, lambda span: span["first_line"] + span["n_lines"])
    return let(prefix_scan(span_ends, F.greatest), merge)


def _remove_spans(text: Column, removed: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        def slice_gap(i: Column) -> Column:
            prev_span = F.get(removed, i - 1)
            start = F.coalesce(prev_span["first_line"] + prev_span["n_lines"], F.lit(0))
            end = F.coalesce(F.get(removed, i)["first_line"], F.size(lines))
            return F.slice(lines, start + 1, end - start)

        gaps = F.transform(F.sequence(F.lit(0), F.size(removed)), slice_gap)
        return F.array_join(F.flatten(gaps), "\n")

    return F.when(F.size(removed) == 0, text).otherwise(
        let(_lines(text), join_remaining_lines)
    )


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _slice_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span["first_line"] + 1, span["n_lines"])


def _span_struct(first_line: Column, n_lines: Column) -> Column:
    return F.struct(first_line.alias("first_line"), n_lines.alias("n_lines"))


def _encode_span(first_line: Column, n_lines: Column) -> Column:
    """Pack a span into a single long, because Spark compares arrays of structs pairwise."""
    return F.shiftleft(first_line.cast("long"), 32) + n_lines


def _decode_span(code: Column) -> Column:
    return _span_struct(
        F.shiftright(code, 32).cast("int"), code.bitwiseAND(2**32 - 1).cast("int")
    )


def _spans_or_empty(column: str) -> Column:
    return F.coalesce(column, F.array().cast("array<long>"))
