WITH per_slice AS (
    SELECT country, process_date, sum(routine) AS routine, sum(bonus) AS bonus
    FROM counted
    GROUP BY ALL
)
SELECT request_id, if(ok, 'ok', 'refused') AS status,
    if(ok, count(process_date), NULL) AS slices,
    if(ok, coalesce(sum(routine), 0), NULL)::BIGINT AS routine_units,
    if(ok, coalesce(sum(bonus), 0), NULL)::BIGINT AS bonus_units
FROM requests
LEFT JOIN per_slice
    ON process_date BETWEEN bounds[1] AND bounds[2] AND country = coalesce(only_country, country)
GROUP BY request_id, ok
