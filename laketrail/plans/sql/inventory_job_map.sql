SELECT job_id, access_mode, storage_account, storage_container, table_path, n_events,
  entry.* RENAME (Location AS location)
FROM job_table_map AS mapped
JOIN matchable_tables AS located ON located.table_id = mapped.table_id
JOIN metastore_inventory AS entry ON entry.table_id = mapped.table_id
