SELECT uri, storage_account, storage_container, table_path FROM split_uris
