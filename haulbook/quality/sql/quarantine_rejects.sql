SELECT country, process_date, transport_id, route_id, delivery_type, material_id, unit_price,
    quantity, unit,
    concat_ws(
        ',',
        if(missing_value, 'missing_value', NULL),
        if(bad_date, 'bad_date', NULL),
        if(bad_unit, 'bad_unit', NULL),
        if(bad_quantity, 'bad_quantity', NULL),
        if(bad_material, 'bad_material', NULL)
    ) AS reasons
FROM judged_lines
WHERE NOT is_valid
