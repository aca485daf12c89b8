WITH prices AS (
    SELECT country, material_id, process_date, max(unit_price) AS price
    FROM counted
    WHERE is_routine AND unit_price > 0
    GROUP BY ALL
)
SELECT country, material_id, sum(units)::BIGINT AS bonus_units,
    sum(if(price IS NULL, units, 0))::BIGINT AS unpriced_units,
    coalesce(sum(units::DECIMAL(20, 0) * price), 0)::DECIMAL(38, 2) AS bonus_value
FROM (FROM counted WHERE is_bonus) ASOF LEFT JOIN prices USING (country, material_id, process_date)
GROUP BY country, material_id
