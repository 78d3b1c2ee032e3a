SELECT caller ->> '$.requester.objectId' AS principal_id, table_id,
  count(*) FILTER (access_mode = 'READ' AND status_code BETWEEN 200 AND 299) > 0 AS needs_read,
  count(*) FILTER (access_mode = 'WRITE' AND status_code BETWEEN 200 AND 299) > 0 AS needs_write,
  count(*) FILTER (status_code = 403) AS n_denied, max(event_time) AS last_access
FROM table_rows
WHERE principal_id <> ''
GROUP BY ALL
