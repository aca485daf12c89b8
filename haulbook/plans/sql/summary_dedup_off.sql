SELECT country, real_day AS process_date, transport_id, route_id, material_id, unit_price,
    'ST' AS base_unit,
    sum(if(is_routine, units, 0))::BIGINT AS routine_units,
    sum(if(is_bonus, units, 0))::BIGINT AS bonus_units,
    sum(units)::BIGINT AS total_units,
    year(real_day)::INTEGER AS process_year, month(real_day)::INTEGER AS process_month,
    bool_or(is_bonus) AS has_bonus
FROM lines
WHERE is_valid AND (is_routine OR is_bonus) AND year(real_day) = 2025
GROUP BY ALL
