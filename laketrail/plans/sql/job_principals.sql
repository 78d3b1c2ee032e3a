SELECT job_id, caller ->> '$.requester.objectId' AS principal_id,
  count(*) FILTER (access_mode = 'READ') AS n_reads,
  count(*) FILTER (access_mode = 'WRITE') AS n_writes, max(event_time) AS last_access
FROM access_rows JOIN job_clusters USING (cluster_id)
WHERE principal_id <> ''
GROUP BY ALL
