SELECT country, real_day AS process_date, transport_id, route_id, delivery_type, material_id,
    unit_price, quantity, unit
FROM lines
WHERE is_valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY country, real_day, route_id, delivery_type, material_id, quantity
    ORDER BY unit, unit_price NULLS LAST, transport_id
)
