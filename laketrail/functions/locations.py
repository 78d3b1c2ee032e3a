"""Parse table locations: ``abfss://<container>@<account>.dfs.<endpoint suffix>/<table path>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laketrail.functions.paths import strip_trailing_slashes

# Join key between logged paths and table locations.
LOCATION_KEY = ["storage_account", "storage_container", "table_path"]

# Patterns for the three parts of a location, and the scheme of mounted locations.
ACCOUNT_PATTERN = r"@(.*?)\.dfs"
CONTAINER_PATTERN = r"://(.*?)@"
PATH_PATTERN = r"windows\.net/(.*)"
MOUNT_SCHEME = "dbfs:"

_STORAGE_URL = r"(?s)^(?:abfss?|wasbs?)://([^/@]+)@([^/@.]+)\.[^/@]+(/.*)?\z"


def location_parts(location: Column) -> dict[str, Column]:
    """Extract account, container and path as written; ``''`` where the delimiters are missing."""

    def extract_part(pattern: str) -> Column:
        return F.regexp_extract(location, f"(?s){pattern}", 1)

    return {
        "storage_account": extract_part(ACCOUNT_PATTERN),
        "storage_container": extract_part(CONTAINER_PATTERN),
        "table_path": strip_trailing_slashes(extract_part(PATH_PATTERN)),
    }


def is_storage_url(url: Column) -> Column:
    """Check whether the value is a well-formed data lake or blob endpoint URL."""
    return url.rlike(_STORAGE_URL)


def parse_storage_url(url: Column) -> dict[str, Column]:
    """Extract the path and the lowercased account and container; nulls for an invalid URL."""
    valid_url = F.when(is_storage_url(url), url)
    return {
        "storage_account": F.lower(F.regexp_extract(valid_url, _STORAGE_URL, 2)),
        "storage_container": F.lower(F.regexp_extract(valid_url, _STORAGE_URL, 1)),
        "table_path": F.btrim(F.regexp_extract(valid_url, _STORAGE_URL, 3), F.lit("/")),
    }
