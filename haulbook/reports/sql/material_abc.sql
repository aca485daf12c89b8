WITH valued AS (
    SELECT country, material_id, sum(units::DECIMAL(20, 0) * unit_price) AS routine_value,
        sum(routine_value) OVER (
            PARTITION BY country ORDER BY routine_value DESC, material_id
        ) AS reached,
        sum(routine_value) OVER (PARTITION BY country) AS whole
    FROM counted
    WHERE is_routine AND unit_price > 0
    GROUP BY country, material_id
)
SELECT country, material_id, routine_value, reached::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE
        WHEN (reached - routine_value) * 100 < whole * 80 THEN 'A'
        WHEN (reached - routine_value) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM valued
