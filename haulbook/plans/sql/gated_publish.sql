SELECT country, count(*) AS row_count,
    count(*) FILTER (
        total_units <= 0 OR routine_units < 0 OR bonus_units < 0
        OR total_units < routine_units::HUGEINT + bonus_units
    ) AS failing_rows,
    if(failing_rows = 0, 'published', 'stopped') AS status,
    if(failing_rows = 0, row_count, 0) AS rows_in_target
FROM stored_totals
GROUP BY country
