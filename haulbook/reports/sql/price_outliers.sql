WITH sales AS (
    SELECT DISTINCT *
    FROM lines
    WHERE is_routine AND country IS NOT NULL AND real_day IS NOT NULL AND good_material
        AND unit_price > 0
)
SELECT country, real_day AS process_date, transport_id, route_id, delivery_type, material_id,
    unit_price, quantity, unit, quantile_disc(unit_price, 0.5) OVER peers AS median_price
FROM sales
WINDOW peers AS (PARTITION BY country, material_id, year(real_day))
QUALIFY count(*) OVER peers >= 5
    AND (unit_price > median_price * 3 OR unit_price * 3 < median_price)
