WITH instants AS (
  SELECT DISTINCT cluster_id, event_time FROM parsed_access WHERE event_time IS NOT NULL
), starts AS (
  SELECT cluster_id, event_time AS session_start FROM instants
  QUALIFY (event_time - INTERVAL 30 MINUTES
    > lag(event_time) OVER (PARTITION BY cluster_id ORDER BY event_time)) IS NOT FALSE
)
SELECT starts.cluster_id, session_start, max(event_time) AS session_end,
  count(*) FILTER (access_mode = 'READ') AS n_reads,
  count(*) FILTER (access_mode = 'WRITE') AS n_writes
FROM parsed_access AS events
ASOF JOIN starts ON starts.cluster_id = events.cluster_id AND event_time >= session_start
GROUP BY ALL
