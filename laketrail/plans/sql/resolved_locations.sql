WITH replaced AS (
  SELECT table_id, Location, mount_point,
    coalesce(rtrim(source_url, '/') || Location[length('dbfs:' || mount_point) + 1:], Location) AS url
  FROM metastore_inventory
  LEFT JOIN mount_points ON starts_with(Location || '/', 'dbfs:' || mount_point || '/')
  QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY length(mount_point) DESC) = 1
), split AS (
  SELECT *, regexp_extract(
    url, '(?s)^(?:abfs|abfss|wasb|wasbs)://([^/@]+)@([^/@.]+)\.[^/@]+(/.*|)$',
    ['container', 'account', 'path']
  ) AS piece
  FROM replaced
)
SELECT table_id,
  CASE WHEN coalesce(Location, '') = '' THEN 'none' WHEN piece.container = '' THEN 'unresolved'
    WHEN mount_point IS NULL THEN 'direct' ELSE 'mount' END AS location_kind,
  lower(nullif(piece.account, '')) AS storage_account,
  lower(nullif(piece.container, '')) AS storage_container,
  CASE WHEN piece.container <> '' THEN trim(piece.path, '/') END AS table_path
FROM split
