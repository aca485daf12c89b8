SELECT country, real_day AS process_date, transport_id, route_id, delivery_type, material_id,
    quantity, count(*) AS copies, count(DISTINCT (unit, unit_price)) AS versions,
    min(units) AS min_units, max(units) AS max_units,
    min(unit_price) AS min_price, max(unit_price) AS max_price
FROM lines
WHERE is_valid
GROUP BY ALL
HAVING versions > 1
