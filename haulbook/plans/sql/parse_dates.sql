SELECT country, process_date, transport_id, route_id, delivery_type, material_id, unit_price,
    quantity, unit, real_day AS parsed_date
FROM lines
