SELECT event_time, category, operation_name, access_mode, cluster_id, cluster_id_prefix, uri,
  storage_account, storage_container, table_path
FROM access_rows
