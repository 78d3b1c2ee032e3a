WITH busy AS (
  SELECT table_id, list(DISTINCT hour(event_time)) AS hours
  FROM table_access_events WHERE event_time IS NOT NULL GROUP BY ALL
), runs AS (
  SELECT *, list_min([(busy_hour - start + 24) % 24 FOR busy_hour IN hours]) AS quiet
  FROM (SELECT *, unnest(range(24)) AS start FROM busy)
)
SELECT table_id, len(hours)::int AS busy_hours,
  CASE WHEN quiet > 0 THEN start::int END AS quiet_start_hour, quiet::int AS quiet_hours
FROM runs
QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY quiet DESC, start) = 1
