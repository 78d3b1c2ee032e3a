"""Build and parse the URLs of the storage service's hourly log files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FEEDS = ("read", "write")
PUBLIC_ENDPOINT_SUFFIX = "core.windows.net"

# Directory of one account's feed. The placeholders are the feed, the log destination account, the
# endpoint suffix, and the monitored account's subscription, resource group and name.
FEED_URL_SUFFIX = "/blobServices/default/"
FEED_URL_TEMPLATE = (
    "abfss://insights-logs-storage%s@%s.dfs.%s/resourceId=/subscriptions/%s/resourceGroups/%s"
    "/providers/Microsoft.Storage/storageAccounts/%s" + FEED_URL_SUFFIX
)


def build_feed_path(
    feed: str,
    log_account: str,
    subscription_id: str,
    resource_group: str,
    account_name: str,
    zone: str = PUBLIC_ENDPOINT_SUFFIX,
) -> str:
    """Build the directory URL for a monitored account's ``read`` or ``write`` feed."""
    return FEED_URL_TEMPLATE % (
        feed,
        log_account,
        zone,
        subscription_id,
        resource_group,
        account_name,
    )


def feed_url(zone: str) -> Column:
    """Build the same URL as ``build_feed_path`` from columns named after its parameters."""
    format_args = [
        "feed",
        "log_account",
        F.lit(zone),
        "subscription_id",
        "resource_group",
    ]
    return F.format_string(FEED_URL_TEMPLATE, *format_args, "account_name")


def extract_endpoint_suffix(source_file: Column) -> Column:
    """Extract the endpoint suffix from a log file URL; null if it is not a feed URL."""
    suffix = F.regexp_extract(
        source_file, r"^abfss://insights-logs-[^/@]*@[^/.]*\.dfs\.([^/]*)/", 1
    )
    return F.nullif(suffix, F.lit(""))


def extract_monitored_account(source_file: Column) -> Column:
    """Extract the monitored account name from a log file URL; ``''`` if it is missing."""
    return F.regexp_extract(source_file, "/storageAccounts/([^/]*)/", 1)


def folder_hour(source_file: Column) -> Column:
    """Parse a log file's partition path into an hourly timestamp; null if missing or invalid."""
    partition_pattern = r"/y=(\d{4})/m=(\d\d)/d=(\d\d)/h=(\d\d)/"
    partition_path = F.regexp_extract(source_file, partition_pattern, 0)
    return F.regexp_replace(
        partition_path, partition_pattern, "$1-$2-$3 $4:00:00"
    ).try_cast("timestamp_ntz")


def extract_time_partitions(source_file: Column) -> dict[str, Column]:
    """Extract a log file's time partitions as strings. ``m=`` occurs twice: month, then minute."""
    partition_path = F.regexp_substr(
        F.substring_index(source_file, "/y=", -1),
        F.lit(r"^\d{4}/m=\d\d/d=\d\d/h=\d\d/m=\d\d"),
    )
    spans = {"y": (1, 4), "m": (8, 2), "d": (13, 2), "h": (18, 2), "min": (23, 2)}
    return {name: F.substring(partition_path, *span) for name, span in spans.items()}
