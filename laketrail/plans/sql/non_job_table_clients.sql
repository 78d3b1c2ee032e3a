SELECT table_id,
  CASE WHEN is_platform THEN 'unlisted_cluster' ELSE 'external' END AS client_kind,
  CASE WHEN is_platform THEN cluster_id
    ELSE coalesce(string_split(properties.userAgentHeader, '/')[1], '') END AS client,
  feed, count(*) AS n_requests, max(event_time) AS last_access
FROM located_rows JOIN matchable_tables USING (storage_account, storage_container, table_path)
ANTI JOIN listed_clusters AS listed ON is_platform AND listed.cluster_id = located_rows.cluster_id
WHERE client IS NOT NULL
GROUP BY ALL
