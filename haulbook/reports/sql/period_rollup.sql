SELECT
    CASE grouping(country, process_year, process_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'all'
    END AS grain,
    country, process_year, process_month,
    sum(routine)::BIGINT AS routine_units, sum(bonus)::BIGINT AS bonus_units,
    sum(units)::BIGINT AS total_units, count(DISTINCT route_id) AS routes,
    bonus_units / total_units AS bonus_share
FROM counted
GROUP BY ROLLUP (country, process_year, process_month)
HAVING count(*) > 0
