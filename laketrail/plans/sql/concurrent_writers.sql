WITH spans AS (
  SELECT table_id, event_time::date AS event_date, cluster_id, min(event_time) AS began,
    max(event_time) AS ended
  FROM table_access_events
  WHERE access_mode = 'WRITE'
  GROUP BY ALL
)
SELECT table_id, event_date, a.cluster_id AS cluster_a, b.cluster_id AS cluster_b,
  greatest(a.began, b.began) AS overlap_start, least(a.ended, b.ended) AS overlap_end
FROM spans AS a JOIN spans AS b USING (table_id, event_date)
WHERE cluster_a < cluster_b AND overlap_start <= overlap_end
