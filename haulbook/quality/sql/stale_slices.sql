SELECT country, process_date, count(*) AS stored_rows,
    coalesce(sum(total_units), 0)::BIGINT AS stored_units
FROM stored_totals ANTI JOIN counted USING (country, process_date)
WHERE year(process_date) = 2025
GROUP BY ALL
