WITH RECURSIVE mutual AS (
  SELECT table_id, downstream_table_id AS other FROM downstream_impact
  INTERSECT
  SELECT downstream_table_id, table_id FROM downstream_impact
), units AS (
  SELECT table_id, least(table_id, min(other)) AS unit_id, count(other) > 0 AS in_cycle
  FROM job_table_map LEFT JOIN mutual USING (table_id)
  GROUP BY table_id
), links AS MATERIALIZED (
  SELECT DISTINCT source.unit_id, target.unit_id AS next_unit_id
  FROM table_edges
  JOIN units AS source ON source.table_id = source_table_id
  JOIN units AS target ON target.table_id = target_table_id
  WHERE source.unit_id <> target.unit_id
), depths(unit_id, depth) AS (
  SELECT unit_id, 0 FROM units
  UNION
  SELECT next_unit_id, depth + 1 FROM depths JOIN links USING (unit_id)
)
SELECT table_id, unit_id, in_cycle, max(depth) AS wave FROM units JOIN depths USING (unit_id)
GROUP BY ALL
