SELECT country, material_id, process_date, sum(units)::BIGINT AS day_units,
    sum(day_units) OVER one_week::BIGINT AS units_7d,
    sum(day_units) OVER four_weeks::BIGINT AS units_28d,
    count(*) OVER four_weeks AS active_days_28d
FROM counted
WHERE is_routine
GROUP BY country, material_id, process_date
WINDOW
    one_week AS (
        PARTITION BY country, material_id ORDER BY process_date RANGE INTERVAL 6 DAYS PRECEDING
    ),
    four_weeks AS (
        PARTITION BY country, material_id ORDER BY process_date RANGE INTERVAL 27 DAYS PRECEDING
    )
