SELECT job_id, table_id, access_mode, database_name, table_name, count(*) AS n_events,
  count(DISTINCT cluster_id) AS n_clusters, min(event_time) AS first_access,
  max(event_time) AS last_access
FROM table_rows JOIN job_clusters USING (cluster_id)
GROUP BY ALL
