SELECT country, real_day AS process_date, transport_id, route_id, delivery_type, material_id,
    unit_price, quantity, unit
FROM lines
WHERE year(real_day) = 2025
