-- The rows from which the preview may choose.
SELECT event_time, category, operation_name, cluster_id_prefix, uri, storage_account,
  storage_container, table_path
FROM located_rows
WHERE feed = 'read' AND operation_name = 'ReadFile' AND is_platform AND cluster_id IS NOT NULL
