WITH sent AS (
    SELECT DISTINCT country, real_day FROM lines WHERE country IS NOT NULL AND year(real_day) = 2025
),
calendar AS (
    SELECT country, DATE '2025-01-01' + unnest(range(365))::INTEGER AS real_day
    FROM (SELECT DISTINCT country FROM sent)
),
absent AS (
    SELECT *,
        real_day - row_number() OVER (PARTITION BY country ORDER BY real_day)::INTEGER AS stretch
    FROM calendar ANTI JOIN sent USING (country, real_day)
)
SELECT country, min(real_day) AS first_day, max(real_day) AS last_day,
    count(*)::INTEGER AS missing_days
FROM absent
GROUP BY country, stretch
