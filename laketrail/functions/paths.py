"""Column helpers for ``/``-separated paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing_slashes(path: Column) -> Column:
    """Remove trailing slashes: ``a/b//`` becomes ``a/b``."""
    return F.rtrim(path, F.lit("/"))


def substring_bytes(text: Column, start: Column, end: Column) -> Column:
    """Return the substring in the byte range ``[start, end)``; ``''`` if the range is empty.

    Offsets are ``octet_length`` values of prefixes, so multibyte characters are never split. This
    runs for every logged request, and is faster than a regex or a character-based substring.
    """
    length = F.greatest(end - start, F.lit(0))
    return F.substr(text.cast("binary"), start + 1, length).cast("string")


def parent_path_length(path: Column) -> Column:
    """Return the number of bytes before the last slash; -1 if there is no slash."""
    return F.octet_length(path) - F.octet_length(last_segment(path)) - 1


def parent(path: Column) -> Column:
    """Return everything before the last slash; ``''`` if there is no slash."""
    return substring_bytes(path, F.lit(0), parent_path_length(path))


def last_segment(path: Column) -> Column:
    """Return everything after the last slash."""
    return F.substring_index(path, "/", -1)


def prefixes(path: Column, separator: str = "/") -> Column:
    """Return all path prefixes, including the full path: ``a/b/c`` gives ``[a, a/b, a/b/c]``.

    Exploding these turns a "starts with" condition into an equi-join.
    """
    segments = F.split(path, rf"\Q{separator}\E")
    return F.transform(
        segments,
        lambda _, index: F.call_function(
            "substring_index", path, F.lit(separator), index + 1
        ),
    )


def common_path_prefix(path: Column, other: Column) -> Column:
    """Return the longest common prefix of whole segments: ``a/bc`` and ``a/bd`` give ``a``."""
    segments = F.split(path, "/")
    matches = F.zip_with(segments, F.split(other, "/"), lambda a, b: a.eqNullSafe(b))
    prefix_length = F.array_position(F.array_append(matches, False), False) - 1
    return F.array_join(F.slice(segments, 1, prefix_length.cast("int")), "/")


def percent_decoded(text: Column) -> Column:
    """Decode ``%XX`` once as UTF-8, preserving ``+``. Text with a malformed escape is unchanged."""
    is_encoded = text.contains("%") & ~text.rlike("%(?![0-9A-Fa-f]{2})")
    plus_escaped = F.replace(text, F.lit("+"), F.lit("%2B"))
    return F.when(is_encoded, F.try_url_decode(plus_escaped)).otherwise(text)
