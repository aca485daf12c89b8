SELECT strftime(process_date, '%Y%m%d') AS day, country, count(*) AS row_count,
    sum(total_units)::BIGINT AS total_units
FROM totals
WHERE EXISTS (
    FROM requests
    WHERE process_date BETWEEN bounds[1] AND bounds[2] AND country = coalesce(only_country, country)
)
GROUP BY ALL
