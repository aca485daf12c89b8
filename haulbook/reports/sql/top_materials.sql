SELECT country, process_year, process_month,
    row_number() OVER (same_month ORDER BY sum(units) DESC, material_id)::INTEGER AS place,
    material_id, sum(units)::BIGINT AS total_units, sum(bonus)::BIGINT AS bonus_units,
    total_units / sum(total_units) OVER same_month AS unit_share
FROM counted
GROUP BY country, process_year, process_month, material_id
WINDOW same_month AS (PARTITION BY country, process_year, process_month)
QUALIFY place <= 10
