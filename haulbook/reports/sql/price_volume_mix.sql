WITH materials AS (
    SELECT country, route_id,
        sum(units) FILTER (process_year = 2024) AS units_before,
        sum(units) FILTER (process_year = 2025) AS units_after,
        sum(units::DECIMAL(20, 0) * unit_price) FILTER (process_year = 2024) AS value_before,
        sum(units::DECIMAL(20, 0) * unit_price) FILTER (process_year = 2025) AS value_after,
        units_before + units_after IS NOT NULL AS kept
    FROM counted
    WHERE is_routine AND unit_price > 0 AND process_year IN (2024, 2025)
    GROUP BY country, route_id, material_id
),
routes AS (
    SELECT country, route_id,
        coalesce(sum(value_before), 0) AS value_2024, coalesce(sum(value_after), 0) AS value_2025,
        coalesce(sum(value_before) FILTER (NOT kept), 0) AS lost_value,
        coalesce(sum(value_after) FILTER (NOT kept), 0) AS gained_value,
        sum(units_after) FILTER (kept) / sum(units_before) FILTER (kept) AS volume_index,
        sum(value_after) FILTER (kept)::DOUBLE
            / sum(value_before) FILTER (kept)::DOUBLE AS mix_index,
        sum(value_after) FILTER (kept)::DOUBLE
            / sum(units_after * value_before::DOUBLE / units_before) AS price_index
    FROM materials
    GROUP BY country, route_id
)
SELECT * REPLACE (mix_index / volume_index / price_index AS mix_index) FROM routes
