WITH RECURSIVE depths(unit_id, depth) AS (
  SELECT unit_id, 0 FROM job_units
  UNION
  SELECT reader_unit, depth + 1 FROM depths JOIN job_waits ON writer_unit = unit_id
)
SELECT job_id, unit_id, max(depth) AS wave, count(DISTINCT writer_job_id) AS n_waits_for
FROM job_units JOIN depths USING (unit_id) LEFT JOIN job_waits ON reader_job_id = job_id
GROUP BY ALL
