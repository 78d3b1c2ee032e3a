SELECT properties.clientRequestId AS client_request_id, cluster_id_text AS cluster_id
FROM typed_rows
WHERE feed = 'read' AND is_platform AND event_time >= timestamp '2023-01-01'
