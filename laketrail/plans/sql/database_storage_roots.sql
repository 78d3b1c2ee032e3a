WITH grouped AS (
  SELECT database_name, storage_account, storage_container,
    list(string_split(table_path, '/')) AS paths, count(*) AS n_tables,
    count(*) FILTER (location_kind = 'mount') AS n_mounted
  FROM resolved_locations JOIN metastore_inventory USING (table_id)
  WHERE location_kind IN ('direct', 'mount')
  GROUP BY ALL
), measured AS (
  SELECT *, len([
    n FOR n IN generate_series(1, len(paths[1]))
    IF list_bool_and([path[:n] = paths[1][:n] FOR path IN paths])
  ]) AS depth
  FROM grouped
)
SELECT database_name, storage_account, storage_container,
  coalesce(array_to_string(paths[1][:depth], '/'), '') AS root_path, n_tables, n_mounted
FROM measured
