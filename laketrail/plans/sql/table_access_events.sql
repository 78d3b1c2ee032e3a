SELECT table_id, access_mode, cluster_id, event_time, uri, file_path, status_code FROM table_rows
