SELECT * FROM totals WHERE process_year = 2025
