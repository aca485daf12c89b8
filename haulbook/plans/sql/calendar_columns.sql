SELECT *, year(process_date)::INTEGER AS process_year, month(process_date)::INTEGER AS process_month
FROM stored_totals
