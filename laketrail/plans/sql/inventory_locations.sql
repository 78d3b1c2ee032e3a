SELECT table_id, database_name, table_name, Location AS location,
  regexp_extract(Location, '(?s)@(.*?)\.dfs', 1) AS storage_account,
  regexp_extract(Location, '(?s)://(.*?)@', 1) AS storage_container,
  rtrim(regexp_extract(Location, '(?s)windows\.net/(.*)', 1), '/') AS table_path,
  coalesce(storage_account <> '' AND storage_container <> '' AND table_path <> '', false) AS matchable
FROM metastore_inventory
