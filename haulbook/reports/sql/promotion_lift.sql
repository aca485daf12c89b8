WITH visits AS (
    SELECT country, material_id, sum(routine) AS sold, bool_or(is_bonus) AS promoted
    FROM counted
    GROUP BY country, material_id, route_id, process_date
    HAVING bool_or(is_routine)
)
SELECT country, material_id,
    count(*) FILTER (promoted) AS promoted_visits, count(*) FILTER (NOT promoted) AS plain_visits,
    avg(sold) FILTER (promoted) AS promoted_mean, avg(sold) FILTER (NOT promoted) AS plain_mean,
    promoted_mean / plain_mean AS lift
FROM visits
GROUP BY country, material_id
HAVING promoted_visits > 0 AND plain_visits > 0
