SELECT strftime(process_date, '%Y%m%d') AS day, country, count(*) AS row_count,
    sum(total_units)::BIGINT AS total_units
FROM totals
WHERE process_year = 2025
GROUP BY ALL
