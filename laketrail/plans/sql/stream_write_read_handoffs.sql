SELECT table_id, writes.cluster_id AS writer_cluster_id, reads.cluster_id AS reader_cluster_id,
  count(DISTINCT file_path) AS n_files, min(reads.event_time) AS first_read
FROM table_access_events AS writes JOIN table_access_events AS reads USING (table_id, file_path)
WHERE writes.access_mode = 'WRITE' AND reads.access_mode = 'READ'
  AND writer_cluster_id <> reader_cluster_id
  AND reads.event_time BETWEEN writes.event_time AND writes.event_time + INTERVAL 24 HOURS
GROUP BY ALL
