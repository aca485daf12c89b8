SELECT country AS pais, process_date AS fecha_proceso, transport_id AS transporte_id,
    route_id AS ruta_id, material_id, unit_price AS precio_unitario, base_unit AS unidad_base,
    routine_units AS unidades_rutina, bonus_units AS unidades_bonificacion,
    total_units AS total_unidades, process_year AS anio_proceso, process_month AS mes_proceso,
    has_bonus AS es_bonificada
FROM totals
WHERE process_year = 2025
