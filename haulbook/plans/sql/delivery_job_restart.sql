SELECT * FROM totals WHERE process_date BETWEEN '2025-05-01' AND '2025-05-15'
