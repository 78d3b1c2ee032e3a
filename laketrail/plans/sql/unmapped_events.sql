SELECT event_time, cluster_id, access_mode, uri, table_path, has_job, has_table
FROM flagged_rows
WHERE is_platform AND cluster_id IS NOT NULL AND access_mode IS NOT NULL AND table_path IS NOT NULL
  AND NOT (has_job AND has_table)
