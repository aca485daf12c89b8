WITH RECURSIVE served AS (
    SELECT DISTINCT route_id, transport_id
    FROM deliveries
    WHERE route_id IS NOT NULL AND transport_id IS NOT NULL
),
reached (route_id, other) AS (
    SELECT route_id, route_id FROM served
    UNION
    SELECT reached.route_id, onward.route_id
    FROM reached
    JOIN served ON served.route_id = reached.other
    JOIN served AS onward USING (transport_id)
),
members AS (SELECT route_id, min(other) AS pool_id FROM reached GROUP BY route_id),
pools AS (
    SELECT pool_id, count(DISTINCT route_id) AS pool_routes,
        count(DISTINCT transport_id) AS pool_transports
    FROM members JOIN served USING (route_id)
    GROUP BY pool_id
)
SELECT * FROM members JOIN pools USING (pool_id)
