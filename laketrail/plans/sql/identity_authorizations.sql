WITH decisions AS (
  SELECT event_time, caller, unnest(json_extract(caller, '$.authorization[*]')) AS decision
  FROM typed_rows
), entries AS (
  SELECT *, unnest(json_extract(decision, '$.principals[*]')) AS principal FROM decisions
)
SELECT caller ->> 'type' AS identity_type, principal ->> 'id' AS principal_id,
  principal ->> 'type' AS principal_type, decision ->> 'action' AS action,
  decision ->> 'result' AS result, decision ->> 'roleDefinitionId' AS role_definition_id,
  count(*) AS n_entries, max(event_time) AS last_seen
FROM entries
WHERE json_type(principal) = 'OBJECT'
GROUP BY ALL
