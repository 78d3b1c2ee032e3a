WITH fields AS (
  SELECT feed, line_id, delivered_at, 'top' AS parent, unnest(json_keys(record)) AS field_name
  FROM checked_lines WHERE is_good
  UNION
  SELECT feed, line_id, delivered_at, 'properties', unnest(json_keys(record, '$.properties'))
  FROM checked_lines WHERE is_good
), declared AS (
  SELECT 'top' AS parent, column_name AS field_name
  FROM (DESCRIBE SELECT * EXCLUDE (source_file, processing_time) FROM read_logs)
  UNION
  SELECT 'properties', column_name FROM (DESCRIBE SELECT properties.* FROM read_logs)
)
SELECT feed, parent, field_name, count(*) AS n_lines, min(delivered_at) AS first_delivered_at
FROM fields ANTI JOIN declared USING (parent, field_name)
GROUP BY ALL
