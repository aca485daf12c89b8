SELECT country, year(process_date)::INTEGER AS process_year,
    month(process_date)::INTEGER AS process_month,
    sum(units_now)::BIGINT AS current_units, sum(units_after)::BIGINT AS proposed_units,
    (proposed_units - current_units) / nullif(current_units, 0) AS relative_change
FROM (
    SELECT country, process_date, units AS units_now, 0 AS units_after FROM counted
    UNION ALL
    SELECT country, real_day, 0, units
    FROM (SELECT DISTINCT * FROM lines WHERE is_valid AND (is_routine OR is_bonus))
)
GROUP BY 1, 2, 3
