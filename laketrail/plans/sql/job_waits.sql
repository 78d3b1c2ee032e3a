-- The edges between jobs of different units.
SELECT writer_job_id, reader_job_id, writer.unit_id AS writer_unit, reader.unit_id AS reader_unit
FROM job_edges
JOIN job_units AS writer ON writer.job_id = writer_job_id
JOIN job_units AS reader ON reader.job_id = reader_job_id
WHERE writer_unit <> reader_unit
