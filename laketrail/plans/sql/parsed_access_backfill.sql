SELECT event_date, count(*) FILTER (processing_time < timestamp '2023-06-14') AS rows_before,
  count(*) AS rows_after,
  CASE WHEN rows_before = 0 THEN 'new' WHEN rows_after > rows_before THEN 'replaced'
    ELSE 'untouched' END AS outcome
FROM access_rows
GROUP BY event_date
