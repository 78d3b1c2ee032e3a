-- Both log tables as one.
SELECT 'read' AS feed, * FROM read_logs
UNION ALL
SELECT 'write' AS feed, * FROM write_logs
