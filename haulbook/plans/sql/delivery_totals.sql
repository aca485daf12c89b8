SELECT * EXCLUDE (process_year, process_month, has_bonus) FROM totals
