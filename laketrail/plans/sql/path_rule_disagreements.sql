WITH differing AS (
  SELECT marker.storage_account, marker.storage_container,
    coalesce(marker.table_path, '') AS marker_path, pattern.table_path AS pattern_path,
    count(*) AS n_uris
  FROM uri_parts AS marker JOIN uri_parts_regex AS pattern USING (uri)
  WHERE marker_path <> pattern_path
  GROUP BY ALL
)
SELECT storage_account, storage_container, marker_path, pattern_path, n_uris,
  count(*) FILTER (table_path = marker_path) > 0 AS marker_registered,
  count(*) FILTER (table_path = pattern_path) > 0 AS pattern_registered
FROM differing LEFT JOIN matchable_tables USING (storage_account, storage_container)
GROUP BY ALL
