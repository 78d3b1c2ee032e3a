WITH readers AS (
  SELECT table_id, cluster_id AS reader_cluster_id, min(event_time) AS first_read
  FROM table_access_events
  WHERE access_mode = 'READ' AND event_time IS NOT NULL
  GROUP BY ALL
)
SELECT readers.*, event_time AS written_at, cluster_id AS writer_cluster_id,
  (epoch_us(first_read) - epoch_us(event_time)) // 1000000 AS age_seconds
FROM readers LEFT JOIN table_access_events AS writes
  ON writes.table_id = readers.table_id AND access_mode = 'WRITE' AND event_time <= first_read
QUALIFY 1 = row_number() OVER (
  PARTITION BY readers.table_id, reader_cluster_id ORDER BY event_time DESC, cluster_id)
