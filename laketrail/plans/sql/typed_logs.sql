SELECT feed, correlation_id, operation_name, uri, event_time, event_date, cluster_id, is_platform,
  status_code, duration_ms, server_latency_ms, content_length_header, request_header_size,
  request_body_size, response_header_size, response_body_size
FROM typed_rows
