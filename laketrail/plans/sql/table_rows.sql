-- Each access once for every table at its location.
SELECT * FROM access_rows JOIN matchable_tables USING (storage_account, storage_container, table_path)
