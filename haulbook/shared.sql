WITH
-- All typed lines with their source, their real day (or null), their class and their base units.
all_lines AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(process_date, '[0-9]{8}') AND process_date >= '0001'
            THEN try_strptime(process_date, '%Y%m%d')::DATE END AS real_day,
        coalesce(regexp_full_match(material_id, '[A-Z]{2}[0-9]{6}'), false) AS good_material,
        coalesce(unit IN ('CS', 'ST'), false) AS good_unit,
        coalesce(delivery_type IN ('ZPRE', 'ZVE1'), false) AS is_routine,
        coalesce(delivery_type IN ('Z04', 'Z05'), false) AS is_bonus,
        quantity::BIGINT * CASE unit WHEN 'CS' THEN 20 WHEN 'ST' THEN 1 END AS units,
        country IS NOT NULL AND transport_id IS NOT NULL AND route_id IS NOT NULL
            AND real_day IS NOT NULL AND good_material AND good_unit
            AND coalesce(quantity > 0, false) AS is_valid
    FROM (
        SELECT 'history' AS source, *, 0 AS revision FROM deliveries
        UNION ALL BY NAME SELECT 'resend' AS source, * FROM delivery_resends
        UNION ALL BY NAME SELECT 'feed' AS source, *, 0 AS revision FROM delivery_feed
    )
),
lines AS NOT MATERIALIZED (SELECT * FROM all_lines WHERE source = 'history'),
resent_lines AS NOT MATERIALIZED (SELECT * FROM all_lines WHERE source = 'resend'),
feed_lines AS NOT MATERIALIZED (SELECT * FROM all_lines WHERE source = 'feed'),

-- The faults of each line of the history, in reporting order.
judged_lines AS NOT MATERIALIZED (
    SELECT *,
        country IS NULL OR process_date IS NULL OR transport_id IS NULL OR route_id IS NULL
            OR material_id IS NULL OR quantity IS NULL AS missing_value,
        process_date IS NOT NULL AND real_day IS NULL AS bad_date,
        NOT good_unit AS bad_unit,
        coalesce(quantity <= 0, false) AS bad_quantity,
        material_id IS NOT NULL AND NOT good_material AS bad_material,
        NOT (is_routine OR is_bonus) AS unclassified_type
    FROM lines
),

-- The archived lines split into fields: commas inside quotes are hidden while splitting.
csv_fields AS NOT MATERIALIZED (
    SELECT file_name, line_no, line_text,
        [
            replace(field, chr(1), ',') FOR field IN string_split(array_to_string([
                CASE WHEN place % 2 = 0 THEN replace(piece, ',', chr(1)) ELSE piece END
                FOR piece, place IN string_split(line_text, '"')
            ], ''), ',')
        ] AS fields
    FROM delivery_csv
),
csv_headers AS NOT MATERIALIZED (
    SELECT file_name, line_text AS header, fields AS spellings,
        [
            regexp_replace(regexp_replace(lower(field), '^\s+|\s+$', '', 'g'), '[ /-]', '_', 'g')
            FOR field IN fields
        ] AS names,
        [
            'country', 'process_date', 'transport_id', 'route_id', 'delivery_type', 'material_id',
            'unit_price', 'quantity', 'unit'
        ] AS declared
    FROM csv_fields
    WHERE line_no = 1
),
aliased_headers AS NOT MATERIALIZED (
    SELECT file_name, declared,
        [
            coalesce(MAP {
                'pais': 'country', 'país': 'country', 'fecha_proceso': 'process_date',
                'transporte': 'transport_id', 'ruta': 'route_id', 'tipo_entrega': 'delivery_type',
                'material': 'material_id', 'código_art.': 'material_id', 'precio': 'unit_price',
                'cantidad': 'quantity', 'unidad': 'unit'
            }[name], name) FOR name IN names
        ] AS names
    FROM csv_headers
),
-- The data lines typed thrice: with the fields taken by position, by name, and by name or alias.
csv_lines AS NOT MATERIALIZED (
    SELECT read_by, file_name,
        nullif(fields[1], '') AS country,
        nullif(fields[2], '') AS process_date,
        try_cast(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INTEGER) AS transport_id,
        try_cast(regexp_extract(fields[4], '^[+-]?[0-9]+$') AS INTEGER) AS route_id,
        nullif(fields[5], '') AS delivery_type,
        nullif(fields[6], '') AS material_id,
        try_cast(
            regexp_extract(fields[7], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            AS DECIMAL(10, 2)
        ) AS unit_price,
        try_cast(regexp_extract(fields[8], '^[+-]?[0-9]+$') AS INTEGER) AS quantity,
        nullif(fields[9], '') AS unit
    FROM (
        SELECT 'position' AS read_by, * FROM csv_fields
        UNION ALL
        SELECT 'name', file_name, line_no, line_text,
            [fields[list_position(names, wanted)] FOR wanted IN declared]
        FROM csv_fields JOIN csv_headers USING (file_name)
        WHERE list_unique(names) = len(names) AND list_has_all(names, declared)
        UNION ALL
        SELECT 'alias', file_name, line_no, line_text,
            [fields[list_position(names, wanted)] FOR wanted IN declared]
        FROM csv_fields JOIN aliased_headers USING (file_name)
        WHERE list_sort([name FOR name IN names IF name IN declared]) = list_sort(declared)
    )
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
),
judged_csv_lines AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(process_date, '[0-9]{8}') AND process_date >= '0001'
            THEN try_strptime(process_date, '%Y%m%d')::DATE END AS real_day,
        coalesce(delivery_type IN ('ZPRE', 'ZVE1'), false) AS is_routine,
        coalesce(delivery_type IN ('Z04', 'Z05'), false) AS is_bonus,
        quantity::BIGINT * CASE unit WHEN 'CS' THEN 20 WHEN 'ST' THEN 1 END AS units,
        coalesce(
            country IS NOT NULL AND transport_id IS NOT NULL AND route_id IS NOT NULL
            AND real_day IS NOT NULL AND units > 0
            AND regexp_full_match(material_id, '[A-Z]{2}[0-9]{6}'),
            false
        ) AS is_valid
    FROM csv_lines
),
file_lines AS NOT MATERIALIZED (FROM judged_csv_lines WHERE read_by = 'position'),

-- One valid line per business key, for each input that a run can have.
survivors AS NOT MATERIALIZED (
    SELECT source, revision, country, real_day AS process_date, transport_id, route_id,
        delivery_type, material_id, unit_price, quantity, unit, is_routine, is_bonus, units,
        if(is_routine, units, 0) AS routine, if(is_bonus, units, 0) AS bonus,
        year(real_day)::INTEGER AS process_year, month(real_day)::INTEGER AS process_month
    FROM (
        SELECT * FROM all_lines
        UNION ALL BY NAME SELECT 'files' AS source, 0 AS revision, * FROM file_lines
        UNION ALL BY NAME
        SELECT 'aliased files' AS source, 0 AS revision, *
        FROM judged_csv_lines WHERE read_by = 'alias'
        UNION ALL BY NAME
        SELECT * REPLACE ('history and feed' AS source) FROM all_lines WHERE source <> 'resend'
    )
    WHERE is_valid
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source, revision, country, real_day, transport_id, route_id, delivery_type,
            material_id, quantity
        ORDER BY unit, unit_price NULLS LAST
    )
),
counted AS NOT MATERIALIZED (
    SELECT * FROM survivors WHERE source = 'history' AND (is_routine OR is_bonus)
),
all_totals AS NOT MATERIALIZED (
    SELECT source, revision, country, process_date, transport_id, route_id, material_id, unit_price,
        'ST' AS base_unit, sum(routine)::BIGINT AS routine_units, sum(bonus)::BIGINT AS bonus_units,
        sum(units)::BIGINT AS total_units, process_year, process_month, sum(bonus) > 0 AS has_bonus
    FROM survivors
    WHERE is_routine OR is_bonus
    GROUP BY ALL
),
totals AS NOT MATERIALIZED (
    SELECT * EXCLUDE (source, revision) FROM all_totals WHERE source = 'history'
),
load_materials AS NOT MATERIALIZED (
    SELECT DISTINCT (country, real_day, transport_id, route_id) AS load_key, material_id
    FROM lines
    WHERE country IS NOT NULL AND transport_id IS NOT NULL AND route_id IS NOT NULL
        AND real_day IS NOT NULL AND good_material AND quantity > 0
),

-- The queued requests with their defaults filled in, and whether each is accepted.
spelled_requests AS (
    SELECT request_id, nullif(country, '') AS only_country,
        [
            CASE WHEN regexp_full_match(bound, '\d{4}-\d\d-\d\d|\d{8}') AND bound >= '0001'
                THEN try_strptime(replace(bound, '-', ''), '%Y%m%d')::DATE END
            FOR bound IN [
                coalesce(nullif(start_date, ''), '2025-01-01'),
                coalesce(nullif(end_date, ''), '2025-12-31')
            ]
        ] AS bounds
    FROM run_requests
),
requests AS (SELECT *, coalesce(bounds[1] <= bounds[2], false) AS ok FROM spelled_requests)
