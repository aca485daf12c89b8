WITH vehicles AS (
    SELECT country, route_id, transport_id AS main_transport_id
    FROM counted
    GROUP BY country, route_id, transport_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, route_id ORDER BY sum(units) DESC, transport_id
    )
)
SELECT country, route_id, count(DISTINCT process_date) AS active_days,
    count(DISTINCT (process_date, transport_id)) AS loads, count(DISTINCT material_id) AS materials,
    sum(units)::BIGINT AS total_units, sum(bonus) / sum(units) AS bonus_share, main_transport_id,
    rank() OVER (PARTITION BY country ORDER BY sum(units) DESC)::INTEGER AS country_rank
FROM counted JOIN vehicles USING (country, route_id)
GROUP BY country, route_id, main_transport_id
