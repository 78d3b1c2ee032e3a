"""Column expressions for a storage request's caller, access mode and status."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

READ = "READ"
WRITE = "WRITE"

# Values logged by the compute platform and the storage service: the user agent substring common
# to all clusters, the cluster id format, the separator that follows it in a request id, and the
# two operations that transfer file contents.
PLATFORM_AGENT = "databricks"
CLUSTER_ID_PATTERN = r"[0-9]{4}-[0-9]{6}-[a-z0-9]+"
REQUEST_ID_SEPARATOR = "--"
READ_OPERATION = "ReadFile"
WRITE_OPERATION = "AppendFile"

ACCESS_MODES: Mapping[str, str] = {READ_OPERATION: READ, WRITE_OPERATION: WRITE}


def is_platform(user_agent: Column) -> Column:
    """Check whether the request came from a compute platform cluster. Never null."""
    return F.coalesce(F.lower(user_agent).contains(PLATFORM_AGENT), F.lit(False))


def extract_cluster_id(request_id: Column) -> Column:
    """Extract the first cluster id anywhere in a client request id; ``''`` if there is none."""
    return F.regexp_extract(request_id, CLUSTER_ID_PATTERN, 0)


def cluster_id(request_id: Column) -> Column:
    """Extract the first cluster id anywhere in a client request id; null if there is none."""
    return F.regexp_substr(request_id, F.lit(CLUSTER_ID_PATTERN))


def cluster_id_prefix(request_id: Column) -> Column:
    """Return the request id up to its first separator, which is normally the cluster id."""
    return F.substring_index(request_id, REQUEST_ID_SEPARATOR, 1)


def access_mode(operation: Column, modes: Mapping[str, str] = ACCESS_MODES) -> Column:
    """Map an operation to ``READ`` or ``WRITE``; null if it is not in ``modes``."""
    return F.coalesce(
        *[F.when(operation == name, mode) for name, mode in modes.items()]
    )


def is_read() -> Column:
    """Check whether the row's ``access_mode`` is a read."""
    return F.col("access_mode") == READ


def is_write() -> Column:
    """Check whether the row's ``access_mode`` is a write."""
    return F.col("access_mode") == WRITE


def whole_number(text: Column) -> Column:
    """Parse an optionally signed integer as a long; null for ``n/a``, ``1.5`` or an overflow."""
    return F.when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text.try_cast("long"))


def is_success(status_code: Column) -> Column:
    """Check whether the HTTP status indicates success (2xx)."""
    return status_code.between(200, 299)


def is_failure(status_code: Column) -> Column:
    """Check whether the HTTP status is a client or server error."""
    return status_code >= 400


def is_access_denied(status_code: Column) -> Column:
    """Check whether the HTTP status is 403 Forbidden."""
    return status_code == 403
