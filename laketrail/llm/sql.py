"""What the queries return, as plain DuckDB SQL where that can state it. The tests compare both."""

ARCHIVED_PAGES_SQL = r"""
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), stored AS (
    SELECT *,
        CASE WHEN strlen(payload) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    refers_to,
    concat('urn:laketrail:page:', page_id, ':', sha1(payload)) AS record_id
FROM stored
"""
