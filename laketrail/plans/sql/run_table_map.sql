WITH numbered AS (
  SELECT *, row_number() OVER () AS event_no FROM table_access_events
), counted AS (
  SELECT DISTINCT event_no, run_id, job_id, table_id, access_mode, event_time
  FROM numbered JOIN flat_runs USING (cluster_id)
  WHERE result_state = 'SUCCESS' AND job_id IS NOT NULL
    AND event_time BETWEEN start_time AND end_time
)
SELECT run_id, job_id, table_id, access_mode, count(*) AS n_events, min(event_time) AS first_access,
  max(event_time) AS last_access
FROM counted
GROUP BY ALL
