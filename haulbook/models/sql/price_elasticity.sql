WITH sales AS (
    SELECT *, quantile_disc(unit_price, 0.5) OVER (PARTITION BY country, material_id, unit) AS middle
    FROM (SELECT DISTINCT * FROM lines)
    WHERE is_routine AND country IS NOT NULL AND good_material AND good_unit AND quantity > 0
        AND unit_price > 0
)
SELECT country, material_id, unit, count(*) AS row_count,
    regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
    regr_intercept(ln(quantity), ln(unit_price)) AS intercept
FROM sales
WHERE unit_price * 2 >= middle AND unit_price <= middle * 2
GROUP BY country, material_id, unit
HAVING count(*) >= 10 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1
