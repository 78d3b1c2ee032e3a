SELECT job_id, table_id, access_mode,
  count(DISTINCT correlation_id) + count(*) FILTER (correlation_id IS NULL) AS n_requests,
  min(event_time) AS first_access, max(event_time) AS last_access
FROM table_rows JOIN job_clusters USING (cluster_id)
GROUP BY ALL
