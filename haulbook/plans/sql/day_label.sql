SELECT *, strftime(process_date, '%Y%m%d') AS day FROM stored_totals
