SELECT table_id, date_trunc('hour', event_time) AS hour_start,
  count(*) FILTER (access_mode = 'READ') AS n_reads,
  count(*) FILTER (access_mode = 'WRITE') AS n_writes,
  count(*) FILTER (status_code = 403) AS n_denied
FROM table_access_events
WHERE event_time IS NOT NULL
GROUP BY ALL
