WITH sides AS (
  SELECT job_id, table_id, access_mode,
    count(*) FILTER (event_time < timestamp '2023-06-14') AS n_before,
    count(*) FILTER (event_time >= timestamp '2023-06-14') AS n_after
  FROM table_access_events JOIN job_clusters USING (cluster_id)
  WHERE event_time IS NOT NULL
  GROUP BY ALL
)
SELECT *, CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'dropped' ELSE 'kept' END AS change
FROM sides
WHERE job_id IN (SELECT job_id FROM sides WHERE n_before > 0)
  AND job_id IN (SELECT job_id FROM sides WHERE n_after > 0)
