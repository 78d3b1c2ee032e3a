SELECT * FROM file_access_times
WHERE EXISTS (SELECT 1 FROM table_filters WHERE contains(uri, name_fragment))
