SELECT * EXCLUDE (read_by, file_name) FROM csv_lines WHERE read_by = 'position'
