WITH daily AS (
    SELECT country, process_year, process_month, sum(units)::BIGINT AS carried
    FROM counted
    GROUP BY country, process_year, process_month, process_date, transport_id
),
months AS (
    SELECT country, process_year, process_month, count(*) AS loads,
        list(carried ORDER BY carried) AS ascending
    FROM daily
    GROUP BY ALL
)
SELECT country, process_year, process_month, loads,
    ascending[(50 * loads + 99) // 100] AS p50_units,
    ascending[(90 * loads + 99) // 100] AS p90_units,
    ascending[(99 * loads + 99) // 100] AS p99_units,
    ascending[loads] AS max_units
FROM months
