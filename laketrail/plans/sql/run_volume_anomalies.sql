WITH volumes AS (
  SELECT job_id, run_id, sum(n_events)::bigint AS n_events FROM run_table_map GROUP BY ALL
), centred AS (
  SELECT *, median(n_events) OVER (PARTITION BY job_id) AS median_events
  FROM volumes QUALIFY count(*) OVER (PARTITION BY job_id) >= 5
), spread AS (
  SELECT *, median(abs(n_events - median_events)) OVER (PARTITION BY job_id) AS median_deviation
  FROM centred
)
SELECT *, (n_events - median_events) / (1.4826 * greatest(median_deviation, 1)) AS score,
  abs(score) > 3.5 AS is_anomaly
FROM spread
