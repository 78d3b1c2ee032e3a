"""Native column expressions (no UDFs) for parsing access log and metastore strings."""
