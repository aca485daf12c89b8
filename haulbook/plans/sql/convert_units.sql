SELECT country, process_date, transport_id, route_id, delivery_type, material_id, unit_price,
    quantity AS original_quantity, unit AS original_unit, units AS base_quantity, 'ST' AS base_unit
FROM lines
