SELECT country AS pais, process_date AS fecha_proceso, transport_id AS transporte_id,
    route_id AS ruta_id, material_id, unit_price AS precio_unitario, base_unit AS unidad_base,
    routine_units AS unidades_rutina, bonus_units AS unidades_bonificacion,
    total_units AS total_unidades, year(process_date)::INTEGER AS anio_proceso,
    month(process_date)::INTEGER AS mes_proceso, bonus_units > 0 AS es_bonificada,
    strftime(process_date, '%Y%m%d') AS fecha_folder,
    fecha_folder || '/'
        || if(regexp_full_match(country, '[A-Z]{1,64}'), country, 'other-' || sha256(country))
        AS folder
FROM stored_totals
