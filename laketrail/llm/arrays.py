"""SQL array expressions over regex matches in a text, with cost near linear in the match count."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than at each use inside a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(bound_values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.length(F.bin(F.size(bound_values))) - 1)
        return F.aggregate(steps, bound_values, scan_step)

    return let(values, scan)


def find_matches(
    text: Column, pattern: Column, length_func: Callable[[Column], Column] = F.length
) -> Column:
    """Find the leftmost non-overlapping matches of a pattern, which must not match an empty string.

    Each match has a ``value``, ``start`` and exclusive ``end`` offsets measured by ``length_func``,
    and the text ``before`` and ``after`` it, up to the adjacent match.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                matches[i].alias("value"),
                (end - length_func(matches[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        offset_deltas = F.transform(
            matches, lambda value, i: length_func(gaps[i]) + length_func(value)
        )
        return F.transform(prefix_scan(offset_deltas), build_match)

    def split_and_locate(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: locate_matches(matches, bound_gaps))

    return let(F.regexp_extract_all(text, pattern, 0), split_and_locate)


def flag_contained(spans: Column, rank_field: str) -> Column:
    """Sort spans by ``start`` and add a ``contained`` flag for those inside another span.

    Among spans with equal ``start`` and ``end``, the lowest ``rank_field`` contains the others.
    """

    def add_sort_key(span: Column) -> Column:
        sort_key = F.struct(span["start"], -span["end"], span[rank_field])
        return F.struct(sort_key.alias("order"), span.alias("span"))

    def flag_spans(sorted_spans: Column, running_max_end: Column) -> Column:
        return F.transform(
            sorted_spans,
            lambda span, i: span.withField(
                "contained",
                F.coalesce(F.get(running_max_end, i - 1) >= span["end"], F.lit(False)),
            ),
        )

    return let(
        F.sort_array(F.transform(spans, add_sort_key))["span"],
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: flag_spans(sorted_spans, max_ends),
        ),
    )
