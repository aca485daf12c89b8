WITH used AS (
    SELECT DISTINCT *
    FROM lines
    WHERE country IS NOT NULL AND route_id IS NOT NULL AND material_id IS NOT NULL
        AND real_day IS NOT NULL AND quantity > 0
),
bonus_days AS (
    SELECT country, route_id, material_id, real_day AS process_date, count(*) AS bonus_rows
    FROM used
    WHERE is_bonus
    GROUP BY ALL
)
SELECT bonus_days.*, max(sale.real_day) AS last_routine_date
FROM bonus_days
LEFT JOIN (FROM used WHERE is_routine) AS sale
    ON sale.country = bonus_days.country AND sale.route_id = bonus_days.route_id
    AND sale.material_id = bonus_days.material_id AND sale.real_day <= bonus_days.process_date
GROUP BY ALL
HAVING coalesce(min(bonus_days.process_date - sale.real_day) > 7, true)
