SELECT country, process_date, transport_id, route_id, delivery_type, material_id, unit_price,
    quantity, unit
FROM judged_lines
WHERE NOT missing_value
