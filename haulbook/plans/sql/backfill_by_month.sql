SELECT months.number::INTEGER AS process_month,
    count(DISTINCT (country, process_date)) FILTER (country IS NOT NULL) AS slices,
    count(country) AS row_count,
    coalesce(sum(total_units), 0)::BIGINT AS total_units
FROM range(1, 13) AS months (number)
LEFT JOIN totals ON totals.process_month = months.number AND process_year = 2024
GROUP BY months.number
