SELECT * EXCLUDE (read_by) FROM csv_lines WHERE read_by = 'name'
