SELECT *, '20250114' AS day FROM stored_totals WHERE country = 'GT' AND process_date = '2025-01-14'
