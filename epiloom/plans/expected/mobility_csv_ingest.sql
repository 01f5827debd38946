SELECT * EXCLUDE (file_name, line_no, delivered_at) FROM delivered_rows
