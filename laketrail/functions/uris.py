"""Parse logged URIs: ``https://<account>.dfs.<endpoint suffix>/<container>/<table path>/<file>``.

Logged URIs contain unescaped spaces and percent signs that break ``parse_url``, so the parts are
extracted with string functions. Nothing is percent-decoded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laketrail.functions import paths

# Substrings that identify a path segment as being inside a table directory, in priority order:
# partition directory markers, then log directory and data file names.
TABLE_MARKERS = (
    "%3D",
    "=",
    "_delta_log",
    "part-",
    ".json",
    ".csv",
    "_committed",
    ".crc",
    ".parquet",
)

# Alternative patterns that rely on the URI structure and need no list of file types.
ACCOUNT_PATTERN = r"https://(.*?)\.dfs"
CONTAINER_PATTERN = r"https?://[^/]+/([^/?&]*)"
FILE_KEY_PATTERN = r"https?://[^/]+/[^/]+/([^/?&]+(?:/[^/?&]+)*)"
TABLE_PATH_PATTERN = r"(.*?)(?=/[^/]*(?:_delta_log|\.[^.]+$))"
TABLE_URL_PATTERN = r"^(.*?)/(?:_delta|part-)"

SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*://"


def storage_account(uri: Column) -> Column:
    """Extract the host name up to its first dot; ``''`` for a URI without ``scheme://``."""
    return F.regexp_extract(uri, rf"^{SCHEME_PATTERN}([^./?#]*)", 1)


def file_path(uri: Column) -> Column:
    """Extract the URI path, without the query, fragment or last segment's ``;parameters``."""
    # Cheap string checks come first, so the URI regexes only run on the few rows that need them.
    base_uri = F.when(
        uri.contains("#") | uri.contains(";"),
        F.regexp_extract(uri, rf"^(?:{SCHEME_PATTERN}[^/?#]*)?(?:[^?#]*/)?[^?#;]*", 0),
    ).otherwise(F.split(uri, r"\?", 2)[0])
    has_host = uri.startswith("https://") | uri.rlike(f"^{SCHEME_PATTERN}")
    origin = F.call_function(
        "substring_index", base_uri, F.lit("/"), 3 * has_host.cast("int")
    )
    return paths.substring_bytes(base_uri, F.octet_length(origin), F.octet_length(uri))


def storage_container(path: Column) -> Column:
    """Extract the first directory of a file path; null if it is missing or empty."""
    return F.nullif(F.regexp_extract(path, "/([^/]*)", 1), F.lit(""))


def extract_file_key(path: Column) -> Column:
    """Extract the file path relative to its container."""
    return paths.substring_bytes(path, _key_offset(path), F.octet_length(path))


def table_path(path: Column) -> Column:
    """Extract the path between the container and the first segment with the top-priority marker.

    Returns null if no marker matches, and ``''`` if there is no directory in between. Markers
    contain no slashes, so the text before a marker always ends inside the segment to be dropped.
    """
    before_marker = F.coalesce(
        *[
            F.when(path.contains(marker), F.substring_index(path, marker, 1))
            for marker in TABLE_MARKERS
        ]
    )
    return paths.substring_bytes(
        before_marker, _key_offset(path), paths.parent_path_length(before_marker)
    )


def _key_offset(path: Column) -> Column:
    return F.octet_length(F.substring_index(path, "/", 2)) + 1


def table_url_prefix(uri: Column) -> Column:
    """Return the URI, including the host, up to its transaction log or part file; else ``''``."""
    return F.regexp_extract(uri, f"(?s){TABLE_URL_PATTERN}", 1)


def parts_by_pattern(uri: Column) -> dict[str, Column]:
    """Extract account, container, file key and table path by regex; ``''`` if unmatched.

    These alternative patterns handle any file type, but leave partitions in the table path.
    """
    file_key = F.regexp_extract(uri, FILE_KEY_PATTERN, 1)
    return {
        "storage_account": F.regexp_extract(uri, ACCOUNT_PATTERN, 1),
        "storage_container": F.regexp_extract(uri, CONTAINER_PATTERN, 1),
        "file_key": file_key,
        # Without the anchor, the regex retries a non-matching key from every position.
        "table_path": F.regexp_extract(file_key, f"(?m:^){TABLE_PATH_PATTERN}", 1),
    }


def extract_object_key_account(object_key: Column) -> Column:
    """Extract the account from an object key of the form ``/account/container/path``."""
    return F.split_part(object_key, F.lit("/"), F.lit(2))


def extract_object_key_container(object_key: Column) -> Column:
    """Extract the container from an object key of the form ``/account/container/path``."""
    return F.split_part(object_key, F.lit("/"), F.lit(3))
