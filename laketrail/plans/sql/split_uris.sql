-- Every distinct URI with its path, its segments and its location by the marker rule.
WITH origins AS (
  SELECT uri, regexp_extract(uri, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*') AS origin
  FROM (SELECT DISTINCT uri FROM log_rows WHERE uri IS NOT NULL)
), paths AS MATERIALIZED (
  SELECT uri,
    coalesce(string_split(string_split(origin, '://')[2], '.')[1], '') AS storage_account,
    regexp_replace(regexp_extract(uri[length(origin) + 1:], '^[^?#]*'), ';[^/]*$', '') AS file_path
  FROM origins
), markers AS MATERIALIZED (
  SELECT *, string_split(file_path, '/') AS segments,
    list_filter(
      ['%3D', '=', '_delta_log', 'part-', '.json', '.csv', '_committed', '.crc', '.parquet'],
      lambda candidate: contains(file_path, candidate)
    )[1] AS marker
  FROM paths
), positions AS MATERIALIZED (
  SELECT *,
    list_position(list_transform(segments, lambda segment: contains(segment, marker)), true) AS marked
  FROM markers
)
SELECT *, nullif(segments[2], '') AS storage_container,
  CASE WHEN marked <= 3 THEN '' WHEN marked > 3 THEN array_to_string(segments[3:marked - 1], '/') END
    AS table_path
FROM positions
