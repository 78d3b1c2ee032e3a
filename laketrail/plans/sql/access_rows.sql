-- The rows in which a cluster reads or writes a file in something like a table.
SELECT * FROM located_rows
WHERE is_platform AND cluster_id IS NOT NULL AND access_mode IS NOT NULL AND table_path IS NOT NULL
