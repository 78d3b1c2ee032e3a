WITH checks AS (
  SELECT feed, unnest([
    {name: 'time', text: time, usable: event_time IS NOT NULL},
    {name: 'statusCode', text: statusCode, usable: status_code IS NOT NULL},
    {name: 'durationMs', text: durationMs, usable: duration_ms IS NOT NULL},
    {name: 'responseBodySize', text: properties.responseBodySize,
     usable: response_body_size IS NOT NULL},
    {name: 'clientRequestId', text: properties.clientRequestId, usable: cluster_id IS NOT NULL},
    {name: 'identity', text: identity, usable: caller IS NOT NULL},
    {name: 'uri', text: uri, usable: storage_container IS NOT NULL}
  ]) AS field
  FROM located_rows
)
SELECT feed, field.name AS field_name, count(*) AS n_rows,
  count(*) FILTER (field.text IS NULL) AS n_null,
  count(*) FILTER (field.text IS NOT NULL AND NOT field.usable) AS n_unusable
FROM checks
GROUP BY ALL
