WITH folders AS (
  SELECT table_id, access_mode, event_time, [
    segment
    FOR segment IN string_split(replace(file_path, '%3D', '='), '/')[marked:-2]
    IF contains(segment, '=')
  ] AS partition_folders
  FROM table_rows
)
SELECT table_id, array_to_string(partition_folders, '/') AS partition_path,
  count(*) FILTER (access_mode = 'READ') AS n_reads,
  count(*) FILTER (access_mode = 'WRITE') AS n_writes, max(event_time) AS last_access
FROM folders
WHERE len(partition_folders) > 0
GROUP BY ALL
