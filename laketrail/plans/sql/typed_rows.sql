-- Every log row with its typed fields.
SELECT *,
  correlationId AS correlation_id,
  operationName AS operation_name,
  CASE WHEN regexp_full_match(
      trim(time, ' '), '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?')
    THEN CASE WHEN regexp_matches(time, ':.*[+-]')
      THEN make_timestamp(epoch_us(try_cast(trim(time) AS timestamptz)))
      ELSE try_cast(trim(time) AS timestamp) END
  END AS event_time,
  event_time::date AS event_date,
  regexp_extract(properties.clientRequestId, '[0-9]{4}-[0-9]{6}-[a-z0-9]+') AS cluster_id_text,
  nullif(cluster_id_text, '') AS cluster_id,
  string_split(properties.clientRequestId, '--')[1] AS cluster_id_prefix,
  coalesce(properties.userAgentHeader ILIKE '%databricks%', false) AS is_platform,
  list_transform(
    [statusCode, durationMs, properties.serverLatencyMs, properties.contentLengthHeader,
     properties.requestHeaderSize, properties.requestBodySize, properties.responseHeaderSize,
     properties.responseBodySize],
    lambda text: CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN try_cast(text AS bigint) END
  ) AS numbers,
  numbers[1] AS status_code,
  numbers[2] AS duration_ms,
  numbers[3] AS server_latency_ms,
  numbers[4] AS content_length_header,
  numbers[5] AS request_header_size,
  numbers[6] AS request_body_size,
  numbers[7] AS response_header_size,
  numbers[8] AS response_body_size,
  CASE WHEN json_type(try_cast(identity AS json)) = 'OBJECT' THEN try_cast(identity AS json) END AS caller
FROM log_rows
