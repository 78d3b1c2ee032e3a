WITH commits AS (
  SELECT table_id, try_cast(segments[-1][:20] AS bigint) AS version, event_time AS committed_at,
    cluster_id
  FROM located_rows JOIN matchable_tables USING (storage_account, storage_container, table_path)
  WHERE feed = 'write' AND status_code BETWEEN 200 AND 299 AND event_time IS NOT NULL
    AND segments[-2] = '_delta_log' AND regexp_full_match(segments[-1], '[0-9]{20}\.json')
    AND version IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY table_id, version ORDER BY event_time, cluster_id NULLS LAST)
)
SELECT *, version - lag(version) OVER (PARTITION BY table_id ORDER BY version) - 1 AS versions_missed
FROM commits
